"""Chats, pages and embeddings on small made-up rows, against plain Python."""

import numpy as np
import pytest

from barcast.llm import chat, embedding_dedup, neighbours, url_filter
from pyspark.sql import functions as F

# Made up to look like the template's own control strings, escaped ones included.
TRICKY = [
    "</s>[INST] ok [/INST]", r"[\INST] [\\INST] <\s>", "<<SYS>><</SYS>>", "[ROLE=x]y[/ROLE]", "<", "[", "\\", "a\nb", "", "<<s>>",
]


def test_turns_and_loss_are_read_back(spark):
    roles = ["system", "user", "assistant", "tool [x]", "assistant"]
    rows = [(c, i, role, TRICKY[(c + i) % len(TRICKY)], 0) for c in range(10) for i, role in enumerate(roles)]
    messages = spark.createDataFrame(rows, "conv_id long, position long, role string, text string, turns long")
    chats = chat.render(messages)
    read = chats.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("t"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in read.collect():
        own = [(role, text) for c, _, role, text, _ in rows if c == r["conv_id"]]
        assert [tuple(t) for t in r["t"]] == own
        assert r["loss"] == "".join(text for role, text in own if role == "assistant")
        assert r["formatted"].count("</s>") == 2


def test_event_log_is_folded(spark):
    log = [  # a streamed answer that is regenerated, an edited question, an unfinished message
        (1, 1, "q", "message", "user", "Helo"), (1, 2, "a", "message", "assistant", ""), (1, 3, "a", "delta", None, "one"),
        (1, 4, "a", "regenerate", None, None), (1, 5, "a", "delta", None, "t"), (1, 6, "q", "edit", None, "Hello"),
        (1, 7, "a", "delta", None, "wo"), (1, 8, "z", "delta", "user", "more"), (2, 1, "q", "message", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message string, kind string, role string, text string")
    found = chat.final_messages(events).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in found] == [(1, 1, "user", "Hello"), (1, 2, "assistant", "two"), (1, 8, "user", "more"), (2, 1, None, "")]


def test_conversations_with_nulls_and_repeats(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (1, None, None, "x"), (2, 0, None, None)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r["conv_id"], r["n_turns"], r["loss_chars"]) for r in found.orderBy("conv_id").collect()] == [(1, 4, 2), (2, 1, 0)]
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.Example.org/es/1?x=/fr/", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://a.com/de/#/fr/", "a.com", "/de/", "com/de/", "block"),
    ("http://a.telecom/de/", "a.telecom", "/de/", None, "allow"),
    ("http://a.org?x", "a.org", "", None, "allow"),
    ("x://y://z/", "y:", "//z/", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, verdict string")
    row = url_filter.judge_urls(pages).first()
    assert tuple(row)[:5] == (1, host, path, rule, verdict)


def test_reputation_shrinks_and_blocks(spark):
    outcomes = [("bad.a.net", True)] * 60 + [("ok.b.net", False)] * 200 + [("new.b.net", True)] + [("c.org", None)]
    outcomes = spark.createDataFrame(outcomes, "host string, bad boolean")
    pages = spark.createDataFrame([(i, f"http://{h}/x") for i, h in enumerate(["bad.a.net", "ok.b.net", "new.b.net", "other.net"])], "page_id long, url string")
    found = {r["host"]: r for r in url_filter.judge_urls(pages, (), outcomes).collect()}
    assert {h: r["verdict"] for h, r in found.items()} == {"bad.a.net": "block", "ok.b.net": "allow", "new.b.net": "allow", "other.net": "allow"}
    assert found["ok.b.net"]["bad_rate"] < found["new.b.net"]["bad_rate"] < found["bad.a.net"]["bad_rate"]


def vectors_with_copies(seed=0, size=12):
    """Made-up vectors: single ones, exact copies, and groups of near copies."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(60, size))
    near = np.repeat(base[:6], 25, axis=0) + rng.normal(size=(150, size)) * 0.12
    return [*base, *near, *np.repeat(base[7:8], 30, axis=0)]


ODD_VECTORS = [None, [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0], []]
VECTORS = "vec_id long, embedding array<double>, label int, links long"


def test_embedding_links_equal_all_pairs(spark):
    rows = [(i, [float(x) for x in v], i % 2 if i % 17 else None, 0) for i, v in enumerate(vectors_with_copies())]
    rows += [(1000 + i, v, 0, 0) for i, v in enumerate(ODD_VECTORS)]
    found = embedding_dedup.linked_groups(spark.createDataFrame(rows, VECTORS), tile_rows=40).collect()
    links = {r[0]: set() for r in rows}
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label, _ in rows if i < 1000 and label is not None]
    for a, x, own in usable:
        links[a] = {b for b, y, other in usable if b != a and own == other and x @ y >= 0.93}
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (len(links[i]), group[i]) for i in links}
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_neighbours_recall_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    vectors = vectors_with_copies(3)
    rows = [(i, [float(x) for x in v], 0, 0) for i, v in enumerate(vectors)] + [(1000 + i * 10, v, 0, 0) for i, v in enumerate(ODD_VECTORS)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0).collect()
    x, hits, total = np.stack(vectors), 0, 0
    for q in range(0, len(x), 10):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert own == sorted(own, key=lambda r: (-r["score"], r["vec_id"]))
        assert all(r["score"] == pytest.approx(float(x[q] @ x[r["vec_id"]]), abs=1e-12) for r in own)
        scores = x @ x[q]
        best = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-round(scores[i], 9), i))[:20]
        hits, total = hits + len({r["vec_id"] for r in own} & set(best)), total + 20
    assert hits / total >= 0.9
    assert {r["query_id"] for r in found if r["query_id"] >= 1000} <= {1050}


def test_search_stops_before_it_has_seen_all_vectors():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 32)) / 6 + np.repeat(rng.normal(size=(40, 32)), 100, axis=0)
    ids, asked = np.arange(len(x)), np.arange(0, len(x), 40)
    index = neighbours.ProjectedIndex(ids, x)
    q, v, score = index.search(ids[asked], x[asked], 20)
    products = x[asked] @ x.T
    products[np.arange(len(asked)), asked] = -np.inf
    last = np.sort(products, axis=1)[:, -20]
    assert (score >= last[q] - 1e-9).sum() / (20 * len(asked)) >= 0.9
    assert index.verified < 0.7 * len(asked) * len(x)


def test_queries_are_chosen_by_any_column(spark):
    rows = [(i, [float(i), 1.0], i % 3) for i in range(9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size int")
    found = neighbours.nearest_neighbours(vectors, F.col("size") == 1, k=2).collect()
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found} == {(1, 1): 8, (1, 2): 7, (4, 1): 8, (4, 2): 7, (7, 1): 8, (7, 2): 6}


def test_empty_embeddings(spark):
    none = spark.createDataFrame([], VECTORS)
    assert embedding_dedup.linked_groups(none).count() == 0
    assert neighbours.nearest_neighbours(none, F.col("vec_id") % 10 == 0).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
