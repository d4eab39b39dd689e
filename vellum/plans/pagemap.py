"""The page map: pages placed in the plane, their links, and page classes.

Jobs here build the neighbour graph, enrich and export links, keep the graph
store, compute per-node graph metrics and train a classifier on them. Every
graph metric runs on the same cleaned edge set: links without a self-link,
repeats counted once, and both ends present among the nodes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.draws import uniform
from vellum.functions.order_stats import with_row_index
from vellum.operators import evaluation as ev
from vellum.operators import graph as gr
from vellum.operators import models as mo
from vellum.operators import sampling as sa
from vellum.operators.clean import truncate_to_int
from vellum.operators.neighbours import knn
from vellum.session import fresh_dir, read_table
from vellum.sources.files import csv_scan, csv_sink_indexed
from vellum.sources.graph_store import graph_link_sink, graph_node_scan, graph_node_sink

NODE_LABEL = "Pagina"


def nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "graph_nodes")


def links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "node_links")


def classes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "node_classes")


def graph_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Vertices (``id``) and cleaned directed edges, both persisted."""
    v = nodes(spark, folder).select(F.col("node_id").alias("id")).persist(StorageLevel.MEMORY_AND_DISK)
    e = gr.clean_edges(v, links(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    return v, e


def node_coordinate_truncation(spark: SparkSession, folder: str) -> DataFrame:
    return truncate_to_int(nodes(spark, folder), {"x": "x_int", "y": "y_int"}).select("node_id", "x_int", "y_int")


def node_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    return with_row_index(nodes(spark, folder).select("node_id"), "node_id")


def node_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner equi-join of node coordinates and class rows on node_id (repeats kept)."""
    return nodes(spark, folder).join(classes(spark, folder), "node_id").select("node_id", "x", "y", "author_num")


def edge_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored link with both ends known, with both endpoints' coordinates."""
    n = nodes(spark, folder)
    return (
        links(spark, folder)
        .join(n.select(F.col("node_id").alias("src"), F.col("x").alias("src_x"), F.col("y").alias("src_y")), "src")
        .join(n.select(F.col("node_id").alias("dst"), F.col("x").alias("dst_x"), F.col("y").alias("dst_y")), "dst")
        .select("src", "src_x", "src_y", "dst", "dst_x", "dst_y")
    )


def node_knn_graph(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    return knn(nodes(spark, folder), "node_id", ["x", "y"], k).select("src", "dst")


def same_cluster_links(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Links implied by clusters, counted without expanding them: n * n and n * (n - 1).

    Cluster membership (distinct node, cluster) is written to ``store``, from which
    any pair follows; pairs are only ever counted.
    """
    store = store or fresh_dir(spark, "cluster_members")
    members = classes(spark, folder).where(F.col("author_num").isNotNull()).select("node_id", F.col("author_num").alias("cluster")).distinct()
    members.write.mode("overwrite").parquet(store)
    members = spark.read.parquet(store)
    return members.groupBy("cluster").agg(F.count(F.lit(1)).alias("nodes")).select(
        "cluster",
        "nodes",
        (F.col("nodes") * F.col("nodes")).alias("links"),
        (F.col("nodes") * (F.col("nodes") - 1)).alias("links_no_self"),
    )


def merge_edges(existing: DataFrame, candidates: DataFrame, rel_type: str = "link") -> DataFrame:
    """Distinct existing links, plus candidates not among them; existing links never change."""
    old = existing.select("src", "dst").distinct()
    new = candidates.select("src", "dst").distinct().join(old, ["src", "dst"], "left_anti")
    return old.select("src", "dst", F.lit(rel_type).alias("rel_type"), F.lit("existing").alias("origin")).unionByName(
        new.select("src", "dst", F.lit(rel_type).alias("rel_type"), F.lit("added").alias("origin"))
    )


def link_merge(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the neighbour links into the stored links and write the merged set to the graph store."""
    merged = merge_edges(links(spark, folder), node_knn_graph(spark, folder))
    store = store or fresh_dir(spark, "graph_store")
    graph_link_sink(merged.select("src", "dst"), store, "link", batch_id=0)
    return merged


def graph_store_roundtrip(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store nodes under label 'Pagina' (batch 0) and read that label back."""
    store = store or fresh_dir(spark, "graph_store")
    n = nodes(spark, folder)
    graph_node_sink(n, store, NODE_LABEL, batch_id=0)
    return graph_node_scan(spark, store, NODE_LABEL).select("node_id", "x", "y")


def graph_indexed_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Nodes, links and triplets files with a leading 0-based index; returns the links file read back."""
    output = output or fresh_dir(spark, "graph_export")
    n = nodes(spark, folder)
    idx = with_row_index(n.select("node_id", "x", "y"), "node_id", "index").persist(StorageLevel.MEMORY_AND_DISK)
    csv_sink_indexed(idx.select("index", "x", "y"), f"{output}/nodes")
    ids = idx.select("node_id", "index")
    pairs = (
        links(spark, folder)
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
        .join(ids.select(F.col("node_id").alias("src"), F.col("index").alias("src_index")), "src")
        .join(ids.select(F.col("node_id").alias("dst"), F.col("index").alias("dst_index")), "dst")
        .select("src_index", "dst_index")
    )
    numbered = with_row_index(pairs, ["src_index", "dst_index"], "index").select("index", "src_index", "dst_index").persist(StorageLevel.MEMORY_AND_DISK)
    csv_sink_indexed(numbered, f"{output}/links")
    coords = idx.select("index", "x", "y")
    triplets = (
        numbered.join(coords.select(F.col("index").alias("src_index"), F.col("x").alias("src_x"), F.col("y").alias("src_y")), "src_index")
        .join(coords.select(F.col("index").alias("dst_index"), F.col("x").alias("dst_x"), F.col("y").alias("dst_y")), "dst_index")
        .select("index", "src_index", "src_x", "src_y", "dst_index", "dst_x", "dst_y")
    )
    csv_sink_indexed(triplets, f"{output}/triplets")
    back = csv_scan(spark, f"{output}/links", "index bigint, src_index bigint, dst_index bigint")
    return back


# ------------------------------------------------------------ graph metrics


def node_triangles(spark: SparkSession, folder: str) -> DataFrame:
    v, e = graph_inputs(spark, folder)
    return gr.triangle_count(v, e).withColumnRenamed("id", "node_id")


def node_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    v, e = graph_inputs(spark, folder)
    return gr.pagerank(v, e).withColumnRenamed("id", "node_id")


def node_components(spark: SparkSession, folder: str) -> DataFrame:
    v, e = graph_inputs(spark, folder)
    return gr.connected_components(v, e).withColumnRenamed("id", "node_id")


def node_communities(spark: SparkSession, folder: str) -> DataFrame:
    v, e = graph_inputs(spark, folder)
    return gr.communities(v, e).withColumnRenamed("id", "node_id")


def node_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    v, e = graph_inputs(spark, folder)
    return gr.betweenness(v, e).withColumnRenamed("id", "node_id")


def node_betweenness_sampled(spark: SparkSession, folder: str, p: float = 0.05, seed: int = 5) -> DataFrame:
    """Betweenness estimated from a repeatable share ``p`` of source vertices, rescaled by 1 / p."""
    v, e = graph_inputs(spark, folder)
    flagged = v.withColumn("is_source", uniform("betweenness", seed, "id") < F.lit(p))
    est = gr.betweenness(v, e, flagged.where("is_source").select("id"), scale=1.0 / p)
    return est.join(flagged, "id").select(F.col("id").alias("node_id"), F.col("betweenness").alias("estimate"), "is_source")


def metric_table(v: DataFrame, e: DataFrame) -> DataFrame:
    tri = gr.triangle_count(v, e)
    pr = gr.pagerank(v, e)
    cc = gr.connected_components(v, e)
    cm = gr.communities(v, e)
    bt = gr.betweenness(v, e)
    return (
        tri.join(pr, "id")
        .join(cc, "id")
        .join(cm, "id")
        .join(bt, "id")
        .select(
            F.col("id").alias("node_id"),
            F.col("triangles").cast("long"),
            "pagerank",
            "component",
            "component_size",
            "community",
            "community_size",
            "betweenness",
        )
    )


def node_metric_table(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """All per-node metrics in one table, written as node properties to the graph store."""
    v, e = graph_inputs(spark, folder)
    table = metric_table(v, e)
    store = store or fresh_dir(spark, "graph_store")
    graph_node_sink(table, store, NODE_LABEL, batch_id=0)
    return graph_node_scan(spark, store, NODE_LABEL).drop("batch_id")


def clean_classes(spark: SparkSession, folder: str) -> DataFrame:
    """One label per node: NULL labels dropped, repeats once, nodes with two labels dropped."""
    c = classes(spark, folder).where(F.col("author_num").isNotNull()).distinct()
    single = c.groupBy("node_id").agg(F.count(F.lit(1)).alias("n"), F.first("author_num").alias("author_num"))
    return single.where("n = 1").select("node_id", "author_num")


def node_class_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's class: its own if known, else the commonest one among its linked nodes, spreading outward."""
    v, e = graph_inputs(spark, folder)
    found = gr.spread_labels(v, e, clean_classes(spark, folder).select(F.col("node_id").alias("id"), F.col("author_num").alias("label")))
    return found.select(F.col("id").alias("node_id"), F.col("label").alias("author_num"), "round")


def graph_feature_classifier(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Forest on betweenness and truncated coordinates; importances and test accuracy.

    The betweenness table is written to the graph store as node properties first.
    """
    v, e = graph_inputs(spark, folder)
    bt = gr.betweenness(v, e).withColumnRenamed("id", "node_id")
    store = store or fresh_dir(spark, "graph_store")
    graph_node_sink(bt, store, NODE_LABEL, batch_id=0)
    metrics = graph_node_scan(spark, store, NODE_LABEL).select("node_id", "betweenness")
    joined = (
        nodes(spark, folder)
        .join(clean_classes(spark, folder), "node_id")
        .join(metrics, "node_id")
    )
    joined = truncate_to_int(joined, {"x": "x", "y": "y"}).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    joined = sa.train_test_split(joined, "node_id", (0.8, 0.2), 20).persist(StorageLevel.MEMORY_AND_DISK)
    feats = ["betweenness", "x", "y"]
    train = joined.where("side = 'train'").withColumn("x", F.col("x").cast("double")).withColumn("y", F.col("y").cast("double"))
    test = joined.where("side = 'test'").withColumn("x", F.col("x").cast("double")).withColumn("y", F.col("y").cast("double"))
    model = mo.fit_pipeline(train, feats, mo.random_forest("author_num", 10, 10))
    scored = mo.score(model, test)
    acc = ev.accuracy(scored, "author_num")
    n_test = test.count()
    joined.unpersist()
    rows = [(f, imp, n_test, acc) for f, imp in mo.feature_importances(model, feats)]
    return spark.createDataFrame(rows, "feature string, importance double, test_rows bigint, accuracy double")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables that state what several jobs return.

_GRAPH_SQL = """v AS (SELECT node_id AS id FROM graph_nodes),
e AS (SELECT DISTINCT src, dst FROM node_links
      WHERE src <> dst AND src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
nb AS (SELECT a AS p, b AS q FROM u UNION ALL SELECT b, a FROM u)"""

COORDINATE_TRUNCATION_SQL = """SELECT node_id,
  CASE WHEN lower(x::VARCHAR) LIKE '%nan%' OR abs(x) >= 2147483648 THEN NULL ELSE trunc(x)::INTEGER END AS x_int,
  CASE WHEN lower(y::VARCHAR) LIKE '%nan%' OR abs(y) >= 2147483648 THEN NULL ELSE trunc(y)::INTEGER END AS y_int FROM graph_nodes"""

ROW_IDS_SQL = "SELECT node_id, row_number() OVER (ORDER BY node_id) - 1 AS row_index FROM graph_nodes"

LABEL_JOIN_SQL = "SELECT n.node_id, n.x, n.y, c.author_num FROM graph_nodes n JOIN node_classes c USING (node_id)"

EDGE_TRIPLETS_SQL = """SELECT l.src, a.x AS src_x, a.y AS src_y, l.dst, b.x AS dst_x, b.y AS dst_y
FROM node_links l JOIN graph_nodes a ON a.node_id = l.src JOIN graph_nodes b ON b.node_id = l.dst"""

_KNN_EDGES_SQL = """pts AS (SELECT node_id, x, y FROM graph_nodes WHERE x IS NOT NULL AND lower(x::VARCHAR) NOT LIKE '%nan%' AND y IS NOT NULL AND lower(y::VARCHAR) NOT LIKE '%nan%'),
d AS (SELECT a.node_id AS src, b.node_id AS dst, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
      FROM pts a JOIN pts b ON a.node_id <> b.node_id),
knn AS (SELECT src, dst FROM (SELECT *, row_number() OVER (PARTITION BY src ORDER BY distance, dst) AS rn FROM d) WHERE rn <= 2)"""

KNN_GRAPH_SQL = f"WITH {_KNN_EDGES_SQL} SELECT src, dst FROM knn"

LINK_MERGE_SQL = f"""WITH {_KNN_EDGES_SQL}, old AS (SELECT DISTINCT src, dst FROM node_links)
SELECT src, dst, 'link' AS rel_type, 'existing' AS origin FROM old
UNION ALL
SELECT src, dst, 'link', 'added' FROM knn WHERE (src, dst) NOT IN (SELECT (src, dst) FROM old)"""

SAME_CLUSTER_LINKS_SQL = """SELECT cluster, count(*) AS nodes, count(*) * count(*) AS links, count(*) * (count(*) - 1) AS links_no_self
FROM (SELECT DISTINCT node_id, author_num AS cluster FROM node_classes WHERE author_num IS NOT NULL) GROUP BY cluster"""

STORE_ROUNDTRIP_SQL = "SELECT node_id, x, y FROM graph_nodes"

INDEXED_EXPORT_SQL = """WITH idx AS (SELECT node_id, row_number() OVER (ORDER BY node_id) - 1 AS i FROM graph_nodes),
l AS (SELECT DISTINCT src, dst FROM node_links WHERE src <> dst),
p AS (SELECT a.i AS src_index, b.i AS dst_index FROM l JOIN idx a ON a.node_id = l.src JOIN idx b ON b.node_id = l.dst)
SELECT row_number() OVER (ORDER BY src_index, dst_index) - 1 AS index, src_index, dst_index FROM p"""

TRIANGLES_SQL = f"""WITH {_GRAPH_SQL},
t AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM u e1 JOIN u e2 ON e1.a = e2.a AND e1.b < e2.b
      JOIN u e3 ON e3.a = e1.b AND e3.b = e2.b),
c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id)
SELECT v.id AS node_id, coalesce(c.n, 0) AS triangles FROM v LEFT JOIN c USING (id)"""


def _pagerank_sql(rounds: int = 20) -> str:
    steps = [
        f"r{i} AS MATERIALIZED (SELECT v.id, 0.15 + coalesce(s.s, 0) AS rank FROM v LEFT JOIN "
        f"(SELECT w.dst AS id, sum(r.rank * w.w) AS s FROM w JOIN r{i - 1} r ON r.id = w.src GROUP BY w.dst) s USING (id))"
        for i in range(1, rounds + 1)
    ]
    return (
        f"WITH {_GRAPH_SQL}, w AS (SELECT src, dst, 0.85 / count(*) OVER (PARTITION BY src) AS w FROM e), "
        "r0 AS (SELECT id, 0.15 AS rank FROM v), "
        + ", ".join(steps)
        + f" SELECT id AS node_id, rank AS pagerank FROM r{rounds}"
    )


PAGERANK_SQL = _pagerank_sql()

COMPONENTS_SQL = f"""WITH RECURSIVE {_GRAPH_SQL},
reach(id, r) AS (SELECT id, id FROM v UNION SELECT reach.id, nb.q FROM reach JOIN nb ON nb.p = reach.r),
comp AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
SELECT id AS node_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp"""


def _communities_sql(rounds: int = 10) -> str:
    steps = [
        f"l{i} AS MATERIALIZED (SELECT u AS id, label FROM (SELECT u, label, row_number() OVER (PARTITION BY u ORDER BY n DESC, label) AS rn "
        f"FROM (SELECT vv.u, l.label, count(*) AS n FROM voters vv JOIN l{i - 1} l ON l.id = vv.q GROUP BY vv.u, l.label)) WHERE rn = 1)"
        for i in range(1, rounds + 1)
    ]
    return (
        f"WITH {_GRAPH_SQL}, voters AS (SELECT p AS u, q FROM nb UNION ALL SELECT id, id FROM v), "
        "l0 AS (SELECT id, id AS label FROM v), "
        + ", ".join(steps)
        + f" SELECT id AS node_id, label AS community, count(*) OVER (PARTITION BY label) AS community_size FROM l{rounds}"
    )


COMMUNITIES_SQL = _communities_sql()
