"""Language identification that labels the spans of mixed-language text.

Each word gets a score for each language: the log-likelihood of its letter triples, for
the languages that are written in the word's script.  The Viterbi algorithm then labels
all words at once, paying a penalty for every switch, so that a few odd words do not
break a span while a quoted paragraph becomes one of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.folds import held_out, sample_per_class
from barcast.llm.tables import documents, in_slices

SAMPLE_PER_LANGUAGE = 2_000
SWITCH_PENALTY = 20.0
UNDETERMINED = "und"
MIN_SHARE = 0.5

# Scripts by the first code point of each range; a range ends where the next one starts.
SCRIPT_STARTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
)
_STARTS = np.array([start for start, _ in SCRIPT_STARTS])
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_STARTS))
_SCRIPT_OF_RANGE = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])
# A language is written in the scripts that hold at least this share of its letters.
SCRIPT_SHARE = 0.02

TRIPLES = 1 << 15
# What a word loses in a language that is not written in its script.
FOREIGN_SCRIPT = -100.0


def _letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triples of all words, each word with a blank on both sides, and
    where each word's triples start.  No word may be empty."""
    text = " " + " ".join(words) + " "
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    hashes = points[:-2] * np.uint64(0x9E3779B1) + points[1:-1] * np.uint64(0x85EBCA77) + points[2:] * np.uint64(0xC2B2AE3D)
    hashes = ((hashes ^ (hashes >> np.uint64(15))) % np.uint64(TRIPLES)).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    keep = np.ones(len(hashes), bool)
    keep[starts[1:] - 1] = False  # the triple around the blank between two words
    return hashes[keep], starts - np.arange(len(words))


def _scripts(words: list[str]) -> np.ndarray:
    """The script of each word's first letter."""
    first = np.fromiter((ord(w[0]) for w in words), np.int64, len(words))
    return _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, first, side="right") - 1]


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each letter triple by language, the languages of each script,
    and how common each language is."""

    languages: list[str]
    triples: np.ndarray  # TRIPLES x languages
    scripts: np.ndarray  # scripts x languages, True where the language uses the script
    prior: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row per word, given by its letters in lower case.  A word in a script of no
        known language says nothing."""
        hashes, starts = _triples(words)
        scores = np.add.reduceat(self.triples[hashes], starts, axis=0)
        allowed = self.scripts[_scripts(words)]
        scores = np.where(allowed, scores, scores.min(axis=1, keepdims=True) + FOREIGN_SCRIPT)
        scores[~allowed.any(axis=1)] = 0
        return scores


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word (row) that maximises the sum of scores less ``penalty``
    for each switch."""
    by_language = np.ascontiguousarray(scores.T)
    best = int(by_language.sum(axis=1).argmax())
    lead = np.zeros((len(by_language), len(scores) + 1))
    np.cumsum(by_language - by_language[best], axis=1, out=lead[:, 1:])
    if (lead - np.minimum.accumulate(lead, axis=1)).max() <= penalty / 2:
        return np.full(len(scores), best)  # no run of words gains enough to pay for a switch
    came = np.empty(scores.shape, np.int64)
    stay, total = np.arange(scores.shape[1]), np.zeros(scores.shape[1])
    for i, row in enumerate(scores):
        top = int(total.argmax())
        switch = total < total[top] - penalty
        came[i] = np.where(switch, top, stay)
        total = np.where(switch, total[top] - penalty, total) + row
    path = np.empty(len(scores), np.int64)
    path[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


class Labeller:
    """Labels texts with a model; scores of words are kept while a task runs."""

    WORDS_HELD = 500_000

    def __init__(self, model: LanguageModel, penalty: float = SWITCH_PENALTY):
        self.model, self.penalty = model, penalty
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.scores = np.empty((0, len(self.model.languages)))
        self.letters = np.empty(0, np.int64)

    def _learn(self, texts: list[list[str]]) -> None:
        if len(self.place) > self.WORDS_HELD:
            self._clear()
        new = [w for w in set().union(*texts) if w not in self.place]
        letters = [_letters(w).lower() for w in new]
        spelled = [i for i, w in enumerate(letters) if w]
        scores = np.zeros((len(new), self.scores.shape[1]))
        if spelled:
            scores[spelled] = self.model.word_scores([letters[i] for i in spelled])
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.scores = np.vstack([self.scores, scores])
        self.letters = np.append(self.letters, np.fromiter(map(len, letters), np.int64, len(letters)))

    def label(self, texts: list[str | None]) -> list[tuple[list[str], np.ndarray | None, np.ndarray]]:
        """Per text its words, the language index of each (None if it has no letters),
        and the letters that each language holds."""
        split = [(t or "").split() for t in texts]
        self._learn(split)
        out = []
        for words in split:
            places = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
            letters = self.letters[places]
            if not letters.any():
                out.append((words, None, np.zeros(len(self.model.languages))))
                continue
            scores = self.scores[places]
            if not scores.any():  # no script of a known language: the most common one
                path = np.full(len(words), int(self.model.prior.argmax()))
                out.append((words, path, letters.sum() * self.model.prior))
                continue
            path = best_path(scores, self.penalty)
            out.append((words, path, np.bincount(path, letters, len(self.model.languages))))
        return out


def fit_languages(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the texts of about ``sample`` documents of each ``lang`` outside the
    held-out fold.  Triples are counted on the executors; only their counts, at most
    ``TRIPLES`` per language, reach the driver."""
    rows = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    rows = sample_per_class(rows, "lang", sample)

    def batches(parts):
        for part in parts:
            langs = np.array(part["lang"].to_pylist(), dtype=object)
            texts = part["text"].to_pylist()
            for lang in set(langs):
                words = " ".join(texts[i] or "" for i in np.flatnonzero(langs == lang)).split()
                words = [w for w in (_letters(w).lower() for w in words) if w]
                if not words:
                    continue
                counts = np.bincount(_triples(words)[0], minlength=TRIPLES)
                scripts = np.bincount(_scripts(words), list(map(len, words)), len(SCRIPTS)).astype(np.int64)
                places = np.flatnonzero(counts)
                used = np.flatnonzero(scripts)
                yield pa.record_batch(
                    [
                        pa.array([lang] * (len(places) + len(used))),
                        pa.array(np.append(places, used + TRIPLES)),
                        pa.array(np.append(counts[places], scripts[used])),
                    ],
                    ["lang", "place", "n"],
                )

    counted = rows.select("lang", "text").mapInArrow(batches, "lang string, place long, n long")
    table = counted.groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(sizes)
    counts = np.zeros((TRIPLES + len(SCRIPTS), len(languages)))
    column = {lang: i for i, lang in enumerate(languages)}
    counts[table["place"].to_numpy(), [column[x] for x in table["lang"].to_pylist()]] = table["n"].to_numpy()
    triples = counts[:TRIPLES] + 0.1
    letters = counts[TRIPLES:]
    prior = np.array([float(sizes[x]) for x in languages])
    return LanguageModel(
        languages,
        np.log(triples / triples.sum(axis=0)),
        letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=0), 1),
        prior / max(1.0, prior.sum()),
    )


def language_spans(model: LanguageModel, docs: DataFrame) -> DataFrame:
    """Spans of one language in each text: doc_id, first_word, words and lang, in order.

    ``docs`` needs doc_id and text; words are split at white space.  Texts that are null
    or have no letters have no spans."""

    def batches(parts):
        labeller = Labeller(model)
        for part in in_slices(parts):
            rows = []
            for doc_id, (words, path, _) in zip(part["doc_id"].to_pylist(), labeller.label(part["text"].to_pylist())):
                if path is not None:
                    starts = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
                    ends = np.r_[starts[1:], len(path)]
                    rows += [(doc_id, int(a), int(b - a), model.languages[path[a]]) for a, b in zip(starts, ends)]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "first_word", "words", "lang"])

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, first_word long, words long, lang string")


def language_of(model: LanguageModel, text: Column) -> Column:
    """``lang``, which holds most letters of the spans of a whole text, and ``score``,
    its share of them.  Null texts and texts without letters are ``und`` with score 0;
    so is every text if no language was learned."""

    @F.arrow_udf("lang string, score double")
    def label(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = Labeller(model) if model.languages else None
        for texts in parts:
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if labeller:
                found = (x for i in range(0, len(texts), 1000) for x in labeller.label(texts.slice(i, 1000).to_pylist()))
                for i, (_, path, letters) in enumerate(found):
                    if path is not None:
                        top = int(letters.argmax())
                        langs[i], scores[i] = model.languages[top], letters[top] / letters.sum()
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return label(text)


def keep_documents_in_one_language(docs: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``docs`` without texts that have no letters, or in which no language holds
    ``min_share`` of them; all columns are kept."""
    found = language_of(fit_languages(docs), docs["text"])
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= min_share))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of the table, learned from its ``lang`` column."""
    docs = documents(spark, root)
    found = language_of(fit_languages(docs), F.col("text"))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found")["lang"].alias("lang_pred"), F.col("found")["score"].alias("score"))
