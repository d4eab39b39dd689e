"""Small hand-built inputs with answers worked out by hand."""

import math
import random

import pytest
from pyspark.sql import functions as F

from vellum.functions.draws import uniform
from vellum.functions.order_stats import exact_percentiles, with_row_index
from vellum.operators import features as fe
from vellum.operators import graph as gr
from vellum.operators import profile as pr
from vellum.operators import sampling as sa
from vellum.operators.clean import filter_outliers, truncate_to_int

GRAPH_EDGES = [(0, 1), (1, 2), (2, 0), (2, 3), (2, 4), (3, 5), (4, 5), (6, 7)]


def _graph(spark, edges=GRAPH_EDGES, n=9):
    v = spark.createDataFrame([(i,) for i in range(n)], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    return v, gr.clean_edges(v, e)


def test_uniform_draw_matches_known_value(spark):
    got = spark.range(1).select(uniform("split", 20, F.lit(7)).alias("u")).first()["u"]
    assert got == pytest.approx(0.5763866207562387, abs=1e-15)


def test_triangles(spark):
    v, e = _graph(spark)
    got = {r["id"]: r["triangles"] for r in gr.triangle_count(v, e).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0}


def test_triangles_ignore_direction_and_repeats(spark):
    edges = GRAPH_EDGES + [(1, 0), (0, 1), (5, 5)]
    v, e = _graph(spark, edges)
    got = {r["id"]: r["triangles"] for r in gr.triangle_count(v, e).collect()}
    assert got[0] == 1 and got[5] == 0


def test_pagerank(spark):
    v, e = _graph(spark)
    got = {r["id"]: r["pagerank"] for r in gr.pagerank(v, e).collect()}
    want = [0.287469, 0.394346, 0.485192, 0.287469, 0.287469, 0.638692, 0.15, 0.2775, 0.15]
    for i, w in enumerate(want):
        assert got[i] == pytest.approx(w, abs=1e-6)


def test_components(spark):
    v, e = _graph(spark)
    got = {r["id"]: (r["component"], r["component_size"]) for r in gr.connected_components(v, e).collect()}
    assert [got[i][0] for i in range(9)] == [0, 0, 0, 0, 0, 0, 6, 6, 8]
    assert got[0][1] == 6 and got[6][1] == 2 and got[8][1] == 1


def test_components_long_chain(spark):
    edges = [(i + 1, i) for i in range(40)]
    v, e = _graph(spark, edges, 41)
    got = {r["id"]: r["component"] for r in gr.connected_components(v, e).collect()}
    assert set(got.values()) == {0}


def test_communities(spark):
    v, e = _graph(spark)
    got = {r["id"]: r["community"] for r in gr.communities(v, e).collect()}
    assert [got[i] for i in range(9)] == [0, 0, 0, 0, 0, 0, 6, 6, 8]


def test_communities_two_cliques(spark):
    edges = [(a, b) for a in range(4) for b in range(a + 1, 4)] + [(a, b) for a in range(4, 8) for b in range(a + 1, 8)] + [(3, 4)]
    v, e = _graph(spark, edges, 8)
    got = {r["id"]: r["community"] for r in gr.communities(v, e).collect()}
    assert [got[i] for i in range(8)] == [0, 0, 0, 0, 4, 4, 4, 4]


def test_betweenness(spark):
    v, e = _graph(spark)
    got = {r["id"]: r["betweenness"] for r in gr.betweenness(v, e).collect()}
    assert [got[i] for i in range(9)] == pytest.approx([1, 4, 7, 1.5, 1.5, 0, 0, 0, 0])


def test_betweenness_from_sources_is_partial_sum(spark):
    v, e = _graph(spark)
    sources = spark.createDataFrame([(2,)], "id bigint")
    got = {r["id"]: r["betweenness"] for r in gr.betweenness(v, e, sources, scale=2.0).collect()}
    # from source 2: paths 2->0->1 pass 0 once; 2->3->5 and 2->4->5 split 5's single path
    assert got[0] == pytest.approx(2.0) and got[3] == pytest.approx(1.0) and got[4] == pytest.approx(1.0)


def test_label_index_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    assert fe.label_order(df, "x") == ["c", "a", "b"]


def test_impute_does_not_truncate(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    got = sorted(r["v"] for r in fe.impute_mean(df, ["v"]).collect())
    assert got == [1.0, 1.5, 2.0]


def test_missing_counts_keep_null_and_nan_apart(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    r = pr.missing_counts(df).first()
    assert (r["n_null"], r["n_nan"]) == (1, 1)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in pr.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] == pytest.approx(1.0)


def test_outlier_filter(spark):
    df = spark.createDataFrame([(349.9,), (350.0,), (float("nan"),), (None,)], "f2 double")
    assert [r["f2"] for r in filter_outliers(df, "f2", 350).collect()] == [349.9]


def test_truncation(spark):
    df = spark.createDataFrame([(-20.97,), (0.79,), (float("nan"),), (3e10,)], "x double")
    assert [r["x_int"] for r in truncate_to_int(df, {"x": "x_int"}).collect()] == [-20, 0, None, None]


def test_class_weights(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "y int")
    assert [r["class_weight"] for r in sa.class_weights(df, "y").collect()] == [0.75, 0.25, 0.25, 0.25]


def test_rebalance_counts_and_repeatability(spark):
    df = spark.range(10_000).select(F.col("id").alias("k"), (F.col("id") % 3).cast("double").alias("label"))
    rates = {0: 0.25, 1: 3}
    out = sa.rebalance(df, "label", rates, "k")
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    n = 3334
    assert abs(counts[0.0] - 0.25 * n) <= 4 * math.sqrt(n * 0.25 * 0.75) + 1
    assert counts[1.0] == 3 * 3333 and counts[2.0] == 3333
    assert out.repartition(7).groupBy("label").count().collect() is not None
    again = {r["label"]: r["count"] for r in sa.rebalance(df.repartition(5), "label", rates, "k").groupBy("label").count().collect()}
    assert again == counts


def test_split_is_disjoint_complete_and_partition_free(spark):
    df = spark.range(5000).select(F.col("id").alias("k"))
    a = {(r["k"], r["side"]) for r in sa.train_test_split(df, "k").collect()}
    b = {(r["k"], r["side"]) for r in sa.train_test_split(df.repartition(9), "k").collect()}
    assert a == b and len(a) == 5000
    test_rows = sum(1 for _k, s in a if s == "test")
    assert abs(test_rows - 1000) <= 4 * math.sqrt(0.16 * 5000) + 1


def test_exact_percentiles_match_numpy(spark):
    import numpy as np

    values = [float(x) for x in np.random.default_rng(3).normal(size=3001)] + [float("nan"), None] + [0.0] * 500
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_percentiles(df, ["v"], [0.1, 0.25, 0.5, 0.9])["v"]
    clean = np.array([v for v in values if v is not None and not math.isnan(v)])
    assert got[0] == len(clean)
    assert got[1] == pytest.approx(list(np.quantile(clean, [0.1, 0.25, 0.5, 0.9])), abs=1e-12)


def test_row_index_is_dense(spark):
    df = spark.createDataFrame([(x,) for x in [50, 3, 17, 9, 1000]], "k bigint")
    got = {r["k"]: r["row_index"] for r in with_row_index(df, "k").collect()}
    assert got == {3: 0, 9: 1, 17: 2, 50: 3, 1000: 4}


def test_chi_square_of_a_small_table(spark):
    # 30 of 40 low values and 10 of 40 high ones have label 1: chi-square 20 with one degree of freedom
    rows = [(0.0, i < 30, 7.0) for i in range(40)] + [(1.0, i < 10, 7.0) for i in range(40)]
    df = spark.createDataFrame([(v, int(y), one) for v, y, one in rows], "v double, y int, one double")
    (_, stat, dof, p), (_, flat, no_dof, p_flat) = fe.chisq_test(df, ["v", "one"], "y")
    assert (stat, dof) == (pytest.approx(20.0), 1)
    assert p == pytest.approx(7.744216431e-6, rel=1e-6)
    assert (flat, no_dof, p_flat) == (0.0, 0, 1.0)


def test_percentiles_of_extreme_and_repeated_values(spark):
    values = [float("-inf"), -1.7e308, 1.7e308, float("inf")] + [0.1 + 1e-17 * i for i in range(50)] + [i**9 / 7 for i in range(-300, 300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    n, got = exact_percentiles(df, ["v"], [k / (len(values) - 1) for k in (1, 5, 330, 500, len(values) - 2)])["v"]
    assert n == len(values)
    assert got == [pytest.approx(sorted(values)[k]) for k in (1, 5, 330, 500, len(values) - 2)]


def test_betweenness_raises_rather_than_stop_early(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(7)], "src bigint, dst bigint")
    ids = spark.range(8)
    with pytest.raises(RuntimeError, match="max_depth"):
        gr.betweenness(ids, chain, max_depth=3).collect()


def test_betweenness_searches_follow_what_is_reached(spark, monkeypatch):
    # 300 short chains reach 1,800 pairs in all, far fewer than the 810,000 pairs of their vertices
    ids = spark.range(900)
    edges = ids.where("id % 3 < 2").selectExpr("id AS src", "id + 1 AS dst")
    searches = []
    search = gr.paths.search
    monkeypatch.setattr(gr.paths, "search", lambda *args: searches.append(args) or search(*args))
    got = {r["id"]: r["betweenness"] for r in gr.betweenness(ids, edges, pairs_at_once=2_000).collect()}
    assert got == {k: float(k % 3 == 1) for k in range(900)}
    assert len(searches) == 1


def test_betweenness_matches_brute_force(spark):
    draw = random.Random(8)
    # a hub with many links to it, cycles, and paths of equal length
    links = {(k, 0) for k in range(1, 30)} | {(draw.randrange(40), draw.randrange(40)) for _ in range(70)}
    links = sorted((a, b) for a, b in links if a != b)
    after = {k: [b for a, b in links if a == k] for k in range(40)}
    far, ways = {}, {}
    for s in range(40):
        far[s], ways[s], queue = {s: 0}, {s: 1}, [s]
        for v in queue:
            for w in after[v]:
                if w not in far[s]:
                    far[s][w], ways[s][w] = far[s][v] + 1, 0
                    queue.append(w)
                if far[s][w] == far[s][v] + 1:
                    ways[s][w] += ways[s][v]
    want = {
        v: sum(ways[s][v] * ways[v][t] / ways[s][t] for s in far for t in far[s] if len({s, t, v}) == 3 and v in far[s] and t in far[v] and far[s][v] + far[v][t] == far[s][t])
        for v in range(40)
    }
    got = gr.betweenness(spark.range(40), spark.createDataFrame(links, "src bigint, dst bigint")).collect()
    assert {r["id"]: r["betweenness"] for r in got} == pytest.approx(want)
