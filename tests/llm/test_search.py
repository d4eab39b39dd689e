"""Ranked search, nearest vectors and whitening against plain versions of the same rules, on invented rows."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vellum.llm import collisions, lexical, vectors, whitening

WORDS = [f"w{k}" for k in range(60)] + ["été", "x²", "ΣΑΣ"]


def plain_ranking(docs, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    split = [(i, terms(t)) for i, t in docs]
    n, length = sum(bool(ws) for _, ws in split), sum(len(ws) for _, ws in split)
    df = Counter(w for _, ws in split for w in set(ws))
    want = []
    for item, text in set(items):
        scores = []
        for i, ws in split:
            m, tf = 10 + (90 * len(ws) * n) // max(1, length), Counter(ws)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * m)) for w in set(terms(text)) if tf[w])
            scores += [(-score, i)] * (score > 0)
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores, key=lambda r: (r[0], r[1] is not None, r[1] or 0))[:k], 1)]
    return Counter(want)


@pytest.mark.parametrize("shard, block", [(1 << 21, 1 << 18), (40, 5)])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, shard, block):
    monkeypatch.setattr(lexical, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(lexical, "BLOCK_WORDS", block)
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choices(WORDS, weights=[1 / (k + 1) for k in range(len(WORDS))], k=n))
    docs = [(k, text(rng.choice([1, 5, 40, 41, 300]))) for k in range(300)] + [(1000 + k, "W1, w2; w7") for k in range(150)]
    docs += [(2000, None), (2001, ""), (2002, "-- ..."), (None, "w9 w9"), (7, "w9 w9"), (7, "w9 w9"), (2003, "w3 long " * 20_000)]
    items = [(str(k), text(8)) for k in range(12)] + [("a", None), ("b", "?"), ("c", "unseen"), (None, "w9"), ("1", "w5 W5"), ("1", "w5 W5")]
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id bigint, text string, score string, item string").repartition(3)
    found = lexical.search(frame, spark.createDataFrame([(i, t, 0) for i, t in items], "item_id string, text string, rank int"), k=7)
    assert Counter((r.item_id, r["rank"], r.id, r.score) for r in found.collect()) == plain_ranking(docs, items, 7)


def test_ranked_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([], "item_id string, text string")
    some = spark.createDataFrame([("1", "a b")], items.schema)
    assert lexical.search(docs, some).count() == lexical.search(docs, items).count() == lexical.search(some.selectExpr("1L as doc_id", "text"), items).count() == 0


def vector_table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in rows], "vec_id bigint, embedding array<float>, score string")


def test_nearest_vectors_have_high_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(collisions, "BLOCK_QUERIES", 60)
    monkeypatch.setattr(collisions, "LEAST_ROWS", 500)
    rng = np.random.default_rng(2)
    found = (rng.standard_normal((2000, 24)) + 2 * rng.standard_normal((20, 24))[rng.integers(0, 20, 2000)]).astype(np.float32)
    found *= rng.lognormal(0, 0.3, (2000, 1)).astype(np.float32)  # lengths differ, so the largest inner product isn't the smallest angle
    found[500:1200] = found[500]  # one vector holds a third of all rows
    odd = [(9000, None), (9020, [0] * 24), (9040, [None] + [1] * 23), (9060, [float("nan")] * 24), (9080, [float("inf")] * 24), (None, [1] * 24), (9100, [])]
    frame = vector_table(spark, [*enumerate(found.tolist()), *odd])
    got = {}
    for r in collisions.nearest(frame, frame.vec_id % 20 == 0, k=10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.score)
    assert sorted(got) == list(range(0, 2000, 20))
    exact, hits = found.astype(float), 0
    for q, ranked in got.items():
        assert sorted(ranked) == list(range(1, 11))
        inner = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(2000), -inner.round(9))) if i != q][:10]
        hits += len({i for i, _ in ranked.values()} & set(best))
        assert all(s == pytest.approx(inner[i], rel=1e-12) and i != q for i, s in ranked.values())
        order = [(-s, i) for _, (i, s) in sorted(ranked.items())]
        assert order == sorted(order)
    assert hits >= 0.95 * 10 * len(got)


def test_memory_of_a_search_does_not_grow_with_its_queries():
    found = np.random.default_rng(5).standard_normal((4000, 8))
    shard = collisions.Shard(pa.array(np.arange(4000)), found, k=4)
    tracemalloc.start()
    near = shard.search(np.arange(4000), found)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(near) == 4000 and all(len(n) == 4 for n, _ in near)
    assert peak < 64 << 20  # all queries with all vectors would take 128 MB


def test_nearest_of_few_or_no_vectors(spark):
    few = vector_table(spark, [(0, [1, 0]), (1, [1, 1]), (2, [-1, 0]), (3, [1, 1])])
    assert [(r["rank"], r.id, r.score) for r in collisions.nearest(few, few.vec_id == 0).orderBy("rank").collect()] == [(1, 1, 1.0), (2, 3, 1.0), (3, 2, -1.0)]
    assert collisions.nearest(few, few.vec_id > 5).count() == 0
    none = few.where("false")
    assert collisions.nearest(none, none.vec_id == 0).count() == 0
    with pytest.raises(ValueError, match="one length"):
        collisions.nearest(vector_table(spark, [(0, [1, 0]), (1, [1])]), few.vec_id == 0)


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    plain = np.vstack([rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) + 50, np.full((200, 12), 50.0)]).astype(np.float32)
    frame = vector_table(spark, [*enumerate(plain.tolist()), (9000, None), (9001, [None] * 12), (9002, [float("nan")] * 12), (9003, [])])
    model = whitening.fit(frame, components=5)
    values, axes = np.linalg.eigh(np.cov(plain.astype(float).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert model.rows == 600 and model.error < 1e-9
    assert np.allclose(model.explained, values[:5] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs((model.axes * axes[:, :5]).sum(axis=0)), 1, atol=1e-12)
    done = whitening.whiten(frame, model)
    assert done.columns == [*frame.columns, "whitened"]
    rows = done.orderBy("vec_id").collect()
    assert [r.vec_id for r in rows] == list(range(600))
    assert np.allclose(np.cov(np.array([r.whitened for r in rows]).T, bias=True), np.eye(5), atol=1e-9)


def test_passes_over_many_small_partitions_take_few_tasks(spark):
    rows = np.random.default_rng(4).standard_normal((400, 12)).tolist()
    frame = vector_table(spark, enumerate(rows)).repartition(100)
    context = spark.sparkContext
    context.setJobGroup("whitening-passes", "")
    whitening.fit(frame)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("whitening-passes") for s in tracker.getJobInfo(job).stageIds}
    assert stages and sum(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) < 1000


def test_axes_of_equal_or_no_variance(spark):
    corners = vector_table(spark, [(k, [float(k % 4 == c) for c in range(4)]) for k in range(40)])
    model = whitening.fit(corners)  # three axes share one variance; the fourth has none
    assert np.allclose(model.explained, [1 / 3] * 3) and model.error < 1e-9
    for rows in ([], [(1, [2, 3])], [(1, [2, 3]), (2, [2, 3])]):
        table = vector_table(spark, rows)
        model = whitening.fit(table)
        assert len(model.deviations) == 0
        assert [r.whitened for r in whitening.whiten(table, model).collect()] == [[]] * len(rows)


def test_whole_vectors(spark):
    rows = [(0, [1, 2]), (1, None), (2, []), (3, [1, None]), (4, [float("-inf"), 1]), (5, [0, 0])]
    assert [r.vec_id for r in vector_table(spark, rows).where(vectors.is_whole("embedding")).orderBy("vec_id").collect()] == [0, 5]
