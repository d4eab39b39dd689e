"""Small, hand-made cases for drift, spreading labels, visits, row indexes and JSON files."""

import datetime as dt
import random

import pytest

from vellum.functions.order_stats import prefix_sums, with_row_index
from vellum.operators import features, graph, profile
from vellum.plans import screening


@pytest.fixture
def many_partitions(spark):
    """Small results stay spread over all shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_prefix_sums_across_partitions(spark, many_partitions):
    rows = [(p, k * 7 % 101, k % 5) for p in ("a", "b") for k in range(101)]
    got = prefix_sums(spark.createDataFrame(rows, "p string, k int, w int"), "k", ["w"], ("p",)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["w_before"] == sum(w for p, k, w in rows if p == r["p"] and k < r["k"])


def test_row_index_by_two_keys(spark, many_partitions):
    rows = [(a, b) for a in range(20) for b in range(15)]
    got = with_row_index(spark.createDataFrame(rows, "a int, b int").repartition(5), ["a", "b"], "n").collect()
    assert sorted((r["n"], r["a"], r["b"]) for r in got) == [(n, *row) for n, row in enumerate(rows)]


def test_label_index_of_many_labels(spark):
    rows = [(f"l{k:05}",) for k in range(12_000)] + [("l00007",), (None,)]
    got = {r["label"]: r["n"] for r in features.with_label_index(spark.createDataFrame(rows, "label string"), "label", "n").collect()}
    assert got["l00007"] == 0 and got["l00000"] == 1 and got["l11999"] == 11_999 and got[None] is None


def test_labels_spread_outward(spark):
    vertices = spark.createDataFrame([(k,) for k in range(1, 10)], "id bigint")
    edges = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (5, 6), (7, 8), (9, 8)], "src bigint, dst bigint")
    known = spark.createDataFrame([(1, 2.0), (7, 5.0), (9, 3.0)], "id bigint, label double")
    got = {r["id"]: (r["label"], r["round"]) for r in graph.spread_labels(vertices, edges, known).collect()}
    none = (None, None)
    assert got == {1: (2.0, 0), 2: (2.0, 1), 3: (2.0, 2), 4: (2.0, 3), 5: none, 6: none, 7: (5.0, 0), 8: (3.0, 1), 9: (3.0, 0)}


def test_betweenness_in_batches_of_sources(spark):
    draw = random.Random(3)
    vertices = spark.createDataFrame([(k,) for k in range(12)], "id bigint")
    edges = spark.createDataFrame(sorted({(draw.randrange(12), 11) for _ in range(8)} | {(k, (k * 5 + 1) % 12) for k in range(12)}), "src bigint, dst bigint").where("src != dst")
    whole, parts = (
        {r["id"]: r["betweenness"] for r in graph.betweenness(vertices, edges, pairs_at_once=n).collect()} for n in (10_000, 60)
    )
    assert len(whole) == 12 and max(whole.values()) > 0 and parts == pytest.approx(whole)


def test_drift_matches_brute_force(spark):
    draw = random.Random(5)
    some = [float("nan"), None, *range(8)]
    stored = [(draw.choice(some), draw.gauss(0, 1)) for _ in range(80)]
    files = [(f"file{k % 3}", draw.choice(some), draw.gauss(k % 3, 1)) for k in range(60)] + [("empty", None, float("nan"))]
    as_float = lambda v: None if v is None else float(v)
    got = profile.drift(
        spark.createDataFrame([(as_float(a), b) for a, b in stored], "x double, y double"),
        spark.createDataFrame([(f, as_float(a), b) for f, a, b in files], "file string, x double, y double"),
        "file",
        ["x", "y"],
    ).collect()
    assert len(got) == 8
    for r in got:
        at = ["x", "y"].index(r["measure"])
        numbers = lambda values: [v for v in values if v is not None and v == v]
        old, new = numbers([s[at] for s in stored]), numbers([f[at + 1] for f in files if f[0] == r["file"]])
        assert (r["rows"], r["missing"]) == (n := sum(f[0] == r["file"] for f in files), n - len(new))
        if not new:
            assert r["ks"] is None and r["drifted"] is None
            continue
        ks = max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new)) for v in old + new)
        assert r["ks"] == pytest.approx(ks) and r["drifted"] == (ks > 1.358 * (1 / len(old) + 1 / len(new)) ** 0.5)


# Made-up actions: minutes after noon, in the order of their arrival.
VISITS = [("Ann ", "view", 0), ("ann", "purchase", 60), ("ann", "view", 29), ("bob", "view", 0), ("bob", "view", 30), ("ann", "PURCHASE", 45), ("ann", "view", 60)]


def test_cutoffs_trade_recall_for_specificity(spark, data_dir):
    rows = sorted(screening.screening_cutoff_table(spark, f"{data_dir}/sf0.01").collect())
    assert [r["cutoff"] for r in rows] == list(range(0, 101, 5))
    assert len({sum(r[1:5]) for r in rows}) == 1 and sum(r["best"] for r in rows) == 1
    called = [r["true_positives"] + r["false_positives"] for r in rows]
    assert called == sorted(called, reverse=True) and rows[0]["true_negatives"] == rows[0]["false_negatives"] == 0
    best = max(rows, key=lambda r: (r["recall"] + r["specificity"], -r["cutoff"]))
    assert best["best"] and best["recall"] + best["specificity"] > 1.2
