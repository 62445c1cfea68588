"""Text operators on small made-up documents: null and empty texts, repeats, odd columns."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from barcast.llm.byte_level import SPECIAL_TOKENS, ByteLevelEncoder, read_vocabulary
from barcast.llm import components, language, line_dedup, packing, quality, sentencepiece_bpe, simhash

# Made-up words, so that texts of any length can be built.
WORDS = [a + b + c for a in "bcdfg" for b in "aeiou" for c in "lmnrst"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def table(spark, texts, ids=None):
    rows = [(i, t, "xx", None, None) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


def groups_by_hand(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_counts_bits_of_shingle_hashes():
    words = "the Cat  sat\ton the\nmat".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(b"the Cat  sat\ton the\nmat") % 2**64 == expected
    assert simhash.fingerprint(b" \n ") == 0
    assert simhash.fingerprint(b"One two") % 2**64 == xxh64_intdigest(b"one two", 42)


def test_simhash_groups_equal_all_pairs(spark):
    texts = [None, "", "one two", "one  TWO"]
    for seed in range(40):
        text = made_up(seed, 300)
        texts += [text, text, text + " " + WORDS[seed]]
    docs = table(spark, texts).withColumnsRenamed({"source": "component_id", "n_chars": "print"})
    rows = {r["doc_id"]: r for r in simhash.simhash_groups(docs).collect()}
    prints = {i: simhash.fingerprint((t or "").encode()) % 2**64 for i, t in enumerate(texts)}
    assert {i: int(r["fingerprint"], 16) for i, r in rows.items()} == prints
    assert {i: r["component_id"] for i, r in rows.items()} == groups_by_hand(prints, 4)


def test_close_pairs_with_a_bucket_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    rng = random.Random(3)
    prints = {i: rng.getrandbits(64) for i in range(20)}
    for i in range(20, 120):  # a chain of near copies, and others that share most bits
        prints[i] = prints[i - 20] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
    prints = {i: p for p, i in {p: i for i, p in prints.items()}.items()}
    signed = [(i, p - 2**64 if p >= 2**63 else p) for i, p in prints.items()]
    links = simhash.close_pairs(spark.createDataFrame(signed, "id long, print long"))
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == groups_by_hand(prints, 4)


def test_one_document_of_each_group_stays(spark):
    text = made_up(1, 200)
    docs = table(spark, [text, text, text, made_up(2, 200), made_up(3, 200)], [4, 2, 2, 7, None])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [2, 7, None]


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)]
    found = components.connected_components(spark.createDataFrame(path, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_common_lines_are_dropped_everywhere(spark):
    texts = [f"Own line {i}\n  Share this PAGE\t\n\nÉnd" for i in range(12)]
    texts += [None, "", "share this page", "rare\nrare\nrare", "énd", "\n"]
    docs = table(spark, texts).withColumnsRenamed({"source": "document", "lang": "common"})
    rows = {r["document"]["doc_id"]: r["kept"] for r in line_dedup.without_common_lines(docs).collect()}

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    held = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        stay = [line for line in lines if not key(line) or held[key(line)] < 10]
        assert (rows[i]["n_lines"], rows[i]["n_dropped"]) == (len(lines), len(lines) - len(stay))
        assert (rows[i]["text"] or "") == "\n".join(stay)
    kept = line_dedup.drop_common_lines(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts)


def test_line_runs_merge_levels(spark, scratch_dir):
    runs = line_dedup.LineRuns(spark, scratch_dir, min_documents=5, fanout=2)
    for _ in range(7):
        runs.add(spark.createDataFrame([(1, 1), (2, 3)], "line long, n long"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert {r["line"] for r in runs.common().collect()} == {1, 2}


def test_windows_are_filled_as_by_trying_all_subsets():
    rng = random.Random(5)
    for _ in range(200):
        counts = Counter(rng.choices(range(1, 30), k=rng.randint(1, 9)))
        window = packing.fill_window(dict(counts), 40)
        assert all(0 < c <= counts[n] for n, c in window.items())
        first = max(counts)
        sums = {first}
        for n in (counts - Counter([first])).elements():
            sums |= {s + n for s in sums if s + n <= 40}
        assert sum(n * c for n, c in window.items()) == max(sums)
        windows = list(packing.pack(dict(counts), 40))
        filled = [sum(n * c for n, c in w.items()) + (cut[1] if cut else 0) for w, cut in windows]
        assert sum(filled) == sum(counts.elements()) and set(filled[:-1]) <= {40}


def test_packed_pieces_hold_each_id_once(spark):
    texts = [made_up(i, 40 * i) for i in range(60)] + [None, "", "<|endoftext|> 日本語 🎉 \x00"]
    docs = table(spark, texts + texts[:3], [*range(len(texts)), 900, 901, 902]).withColumnRenamed("source", "start")
    rows = packing.pack_documents(docs.repartition(3), read_vocabulary()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    assert len(by_doc) == len(texts) + 3
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]])
            at += r["length"]
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= packing.SEQUENCE_TOKENS
    assert sum(sum(r["length"] for r in p) < 2048 for p in by_sequence.values()) <= 3  # one per partition


def test_very_long_white_space_is_encoded_as_by_the_tokenizers_library():
    encoder = ByteLevelEncoder(read_vocabulary(), SPECIAL_TOKENS)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    runs = [" " * 3_000_000, "\n" * 3_000_000, "a" + " " * 400_000 + "b c" + "\n \t" * 100_000 + "\nd<|endoftext|> x" + " " * 100_001]
    for text in [*runs, "x" + "\u3000" * 200_000 + "\n y\x1c" + " " * 150_000 + "\x1cz"]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_sentencepiece_ids_equal_the_library(spark):
    model = sentencepiece_bpe.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(8)
    letters = " ▁  \n\tabctheing ßéñ日本語<s>0123🎉\x00\ufeff-_~"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(500)]
    texts += [None, "", " ", "ab" * 5000, " ".join(WORDS)]
    rows = {r["doc_id"]: r for r in sentencepiece_bpe.encode_documents(table(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert rows[i]["ids"] == ids
        assert rows[i]["decoded"] == (library.decode(ids) if ids else "")
    digest = sentencepiece_bpe.encoding_digests(table(spark, ["a b", None]), model).orderBy("doc_id").collect()
    assert digest[0]["ids_sha256"] == hashlib.sha256(",".join(map(str, library.encode("a b"))).encode()).hexdigest()
    assert digest[1]["n_tokens"] == 0


def test_viterbi_equals_trying_all_paths():
    from itertools import product

    rng = np.random.default_rng(4)
    for _ in range(60):
        scores = rng.normal(size=(6, 3)) * rng.choice([0.3, 3, 20])
        value = lambda path: sum(scores[i, x] for i, x in enumerate(path)) - 4 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(value, product(range(3), repeat=6)))
        assert value(language.best_path(scores, 4.0)) == pytest.approx(best)


@pytest.fixture(scope="module")
def two_languages():
    """Made-up languages with different letters, 60 documents each."""
    rng = random.Random(11)
    make = lambda stems, n: " ".join(rng.choice(stems) + rng.choice(stems) for _ in range(n))
    north, south = ["ska", "fjo", "rken", "dalv"], ["ola", "eri", "mano", "ziu"]
    return [("north", make(north, 60)) for _ in range(60)] + [("south", make(south, 60)) for _ in range(60)]


def test_languages_and_spans(spark, two_languages):
    rows = [(i, t, lang, None, None) for i, (lang, t) in enumerate(two_languages)]
    mixed = two_languages[0][1] + " " + two_languages[-1][1]
    rows += [(500, None, "north", None, None), (501, "", None, None, None), (502, "12 -- 3", "south", None, None), (503, mixed, None, None, None), (504, "Привет", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_languages(docs)
    found = docs.select("doc_id", language.language_of(model, docs["text"]).alias("r")).collect()
    found = {r["doc_id"]: r["r"] for r in found}
    assert all(found[i]["lang"] == lang for i, (lang, _) in enumerate(two_languages))
    assert [found[i]["lang"] for i in (500, 501, 502)] == ["und"] * 3
    assert found[504]["lang"] in ("north", "south") and 0 <= found[504]["score"] <= 1
    spans = language.language_spans(model, docs.where("doc_id >= 500")).orderBy("first_word").collect()
    assert [tuple(r) for r in spans if r["doc_id"] == 503] == [(503, 0, 60, "north"), (503, 60, 60, "south")]
    kept = language.keep_documents_in_one_language(docs.withColumnRenamed("source", "score"))
    assert {r["doc_id"] for r in kept.collect()} >= set(range(120)) and kept.columns[3] == "score"


def test_quality_is_learned_and_good_documents_stay(spark):
    rows = [(i, made_up(i, 120) if i % 3 else " | ".join(WORDS[i % 50 :][:60]) + " $$$ ###", None, None, None) for i in range(300)]
    rows += [(900, None, None, None, None), (901, "", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(300)] + [(5, None, 1)], "doc_id long, quality int, toxic int")
    kept = quality.keep_good_documents(docs, labels)
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids - {900, 901} == {i for i in range(300) if i % 3} and kept.columns == docs.columns
    model = quality.fit_quality(docs, labels.limit(0))
    assert model.score(np.zeros((3, len(quality.STATISTICS)))).tolist() == [0.5] * 3


def test_empty_tables(spark):
    docs = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        simhash.simhash_groups(docs), simhash.keep_one_per_group(docs), line_dedup.drop_common_lines(docs),
        packing.pack_documents(docs, read_vocabulary()), quality.keep_good_documents(docs, labels),
        language.keep_documents_in_one_language(docs), sentencepiece_bpe.encoding_digests(docs, sentencepiece_bpe.read_model()),
    ):
        assert result.count() == 0
