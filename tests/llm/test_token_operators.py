"""Packing of whole documents, alignment of two tokenizers and periodic runs, on small
made-up documents with null, empty and repeated texts and odd characters."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
from tokenizers import Tokenizer

from barcast.llm import alignment, best_fit, repeats
from barcast.llm.byte_level import read_vocabulary
from barcast.llm.sentencepiece_bpe import read_model
from tests.llm.test_text_operators import made_up, table

ODD = [
    None, "", " ", "a", "<|endoftext|> </s> <s>", "It's ÉCOLE\tNaïve Ωσς é İ ŉ 42nd…", "日本語 🎉 x", "\n\n a\tb ",
    "▁a", "\x00 x y\x1cz", "don't ''s 'REally 'll", "x" * 3000, "́a ́",
]


def test_word_encoder_equals_the_tokenizers_library():
    description = best_fit.read_tokenizer()
    library = Tokenizer.from_str(description)
    rng = random.Random(2)
    letters = "abTHE 'sré Éß\n\t1207.,!?-#İΣς日́  "
    texts = [t or "" for t in ODD] + ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(3000)]
    encoder = best_fit.WordEncoder(description)
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_each_piece_goes_where_the_squares_add_up_to_the_least():
    rng = random.Random(6)
    squares = lambda gaps: sum(n * n for gap, n in gaps.items() if gap)
    for _ in range(30):
        found, gaps, free = best_fit.OpenSequences(20), Counter(), {}
        for length in rng.choices(range(1, 21), k=60):
            moves = [gaps + Counter([20 - length])]
            moves += [gaps - Counter([gap]) + Counter([gap - length]) for gap in gaps if gap >= length]
            sequence, offset = found.place(length)
            gap = free.get(sequence, 20)
            assert offset == 20 - gap and gap >= length
            if sequence in free:
                gaps -= Counter([gap])
            gaps += Counter([gap - length])
            free[sequence] = gap - length
            gaps.pop(0, None)
            assert squares(gaps) == min(map(squares, moves))


def test_documents_are_packed_whole(spark):
    texts = ODD + [made_up(i, 37 * i) for i in range(60)] + [made_up(99, 9000)]
    docs = table(spark, texts + texts[:3], [*range(len(texts)), 900, 901, 902]).withColumnRenamed("source", "offset")
    rows = best_fit.pack_whole_documents(docs.repartition(3), best_fit.read_tokenizer()).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    assert len(by_doc) == len(texts) + 3
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = [ids[at : at + 4096] for at in range(0, len(ids), 4096)]
        expected = [(k, 4096 * k, len(p), zlib.crc32(p)) for k, p in enumerate(pieces)]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in by_doc[i]) == expected
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 4096
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 4096) + 1


def aligned_by_hand(aligner, text):
    """Groups and links from the byte ranges of all tokens of both sides."""
    a, b = aligner.bytes_encoder.encode(" " + (text or "")).tolist(), aligner.pieces_encoder.encode(text or "")

    def spans(ids, side):
        at = 0
        for i in ids:
            yield at, (at := at + len(side.tokens[i])), i

    if not text or b"".join(aligner.b.tokens[i] for i in b) != (" " + text).encode():
        return 0, 0, "", Counter()
    a_spans, b_spans = list(spans(a, aligner.a)), list(spans(b, aligner.b))
    links = Counter((i, j) for s, e, i in a_spans for t, f, j in b_spans if s < f and t < e)
    groups, start = [], 0
    for end in sorted({e for _, e, _ in a_spans} & {e for _, e, _ in b_spans}):
        sides = ([str(i) for s, _, i in side if start <= s < end] for side in (a_spans, b_spans))
        groups.append("|".join(map(",".join, sides)))
        start = end
    return len(a), len(b), ";".join(groups), links


def test_alignments_equal_all_pairs_of_tokens(spark):
    texts = [t if t != "x" * 3000 else "x" * 90 for t in ODD] + [made_up(i, 12) + ", Überraschung " * (i % 3) for i in range(40)]
    docs = table(spark, texts + [texts[-1]]).withColumnRenamed("source", "row")
    vocabulary, model = read_vocabulary(), read_model()
    aligned = alignment.align_documents(docs, vocabulary, model)
    rows = {r["doc_id"]: r for r in alignment.score_alignments(aligned).collect()}
    aligner = alignment.Aligner(vocabulary, model)
    expected = [aligned_by_hand(aligner, text) for text in [*texts, texts[-1]]]
    counts = Counter(pair for *_, links in expected for pair in links)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    assert len(rows) == len(expected)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        r = rows[i]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_links"]) == (n_a, n_b, groups, links.total())
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert r["n_best"] == sum(n for pair, n in links.items() if counts[pair] == best[pair[0]])
        assert r["count_sum"] == sum(n * counts[pair] for pair, n in links.items())


def test_empty_tables(spark):
    docs = table(spark, [])
    assert best_fit.pack_whole_documents(docs, best_fit.read_tokenizer()).count() == 0
    assert alignment.score_alignments(alignment.align_documents(docs, read_vocabulary(), read_model())).count() == 0


def runs_by_hand(words):
    """All stretches by trying every period at every place, without those of smaller ones."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j
    return sorted((start, length, q) for (start, length), q in found.items())


def test_grammar_gives_the_longest_equal_stretches():
    rng = np.random.default_rng(1)
    for size, letters in [(1, 1), (9, 2), (40, 1), (300, 2), (300, 3), (2000, 50)]:
        words = rng.integers(0, letters, size)
        words[size // 2 :] = words[: size - size // 2]
        grammar = repeats.Grammar(words)
        i, j = np.sort(rng.integers(0, size + 1, (2, 400)), 0)
        i, j = i[i < j], j[i < j]
        for a, b, found in zip(i, j, grammar.reach(i, j)):
            assert found == next((k for k in range(size - b) if words[a + k] != words[b + k]), size - b)


def test_runs_equal_trying_every_period(spark):
    rng = random.Random(9)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "a a a\x0ba\fa a a a", "x " * 500, "a b " * 40 + "a c " + "a b " * 30]
    for _ in range(150):
        unit = rng.choices("abc", k=rng.randint(1, 9))
        texts.append(" ".join(rng.choices("ab", k=rng.randint(0, 30)) + unit * rng.randint(1, 7) + unit[:2] + rng.choices("abc", k=9)))
    docs = table(spark, texts).withColumnRenamed("source", "runs")
    rows = {r["doc_id"]: r for r in repeats.periodic_runs(docs.repartition(3)).collect()}
    digests = {r["doc_id"]: r for r in repeats.run_digests(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_hand(words)
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        repeated = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in repeated).decode()
        assert rows[i]["text"] == kept
        most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        d = digests[i]
        assert (d["n_runs"], d["start"], d["length"], d["period"]) == (len(runs), *most)
        assert d["exponent_milli"] == (1000 * most[1] // most[2] if runs else None)
        assert d["runs_sha256"] == sha("".join("%d,%d,%d\n" % r for r in runs)) and d["collapsed_sha256"] == sha(kept)
    assert repeats.run_digests(docs.limit(0)).count() == 0
