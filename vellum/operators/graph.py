"""Graph metrics on edge-list DataFrames: triangles, PageRank, weakly connected
components, label-propagation communities and shortest-path betweenness.

Vertices are a DataFrame with an ``id`` column and edges one with ``src`` and
``dst``. Every metric returns one row per vertex, isolated vertices included.
Iterative metrics keep their state as DataFrames, persist each round, and cut
the lineage into the shared checkpoint folder every few rounds so plans do not
grow with the number of rounds and lost executors recompute little.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.order_stats import with_row_index
from vellum.operators import paths
from vellum.session import cut_lineage, shared_root

CUT_EVERY = 5
VERTICES_PER_BLOCK = 100_000
PAIRS_PER_BLOCK = 8_000_000


def clean_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Directed simple edges: self-links dropped, repeats once, unknown endpoints dropped."""
    ids = vertices.select(F.col("id"))
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    e = e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return e.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst")


def undirected(edges: DataFrame) -> DataFrame:
    """Undirected simple edges as (a, b) with a < b."""
    return edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).where("a != b").distinct()


def both_ways(und: DataFrame) -> DataFrame:
    """Each undirected edge as two directed neighbour rows (u, v)."""
    return und.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        und.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _per_vertex(vertices: DataFrame, values: DataFrame, col: str, default) -> DataFrame:
    return vertices.select("id").join(values, "id", "left").select("id", F.coalesce(F.col(col), F.lit(default)).alias(col))


def triangle_count(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex, ignoring direction, self-links and repeats.

    Edges are oriented from the lower to the higher (degree, id) endpoint, which
    bounds every out-list by sqrt(2m) even around hubs. Each oriented edge (u, v)
    intersects the out-lists of u and v; every common w closes one triangle,
    found exactly once. No pairs of neighbours are ever enumerated.
    """
    und = undirected(edges).persist(StorageLevel.MEMORY_AND_DISK)
    nb = both_ways(und)
    deg = nb.groupBy("u").agg(F.count(F.lit(1)).alias("deg"))
    ranked = (
        und.join(deg.select(F.col("u").alias("a"), F.col("deg").alias("da")), "a")
        .join(deg.select(F.col("u").alias("b"), F.col("deg").alias("db")), "b")
        .select(
            F.when((F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b"))), F.col("a")).otherwise(F.col("b")).alias("x"),
            F.when((F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b"))), F.col("b")).otherwise(F.col("a")).alias("y"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    out_lists = ranked.groupBy("x").agg(F.collect_list("y").alias("out"))
    tri = (
        ranked.join(out_lists.select(F.col("x"), F.col("out").alias("ox")), "x")
        .join(out_lists.select(F.col("x").alias("y"), F.col("out").alias("oy")), "y")
        .select("x", "y", F.explode(F.array_intersect("ox", "oy")).alias("z"))
    )
    counts = tri.select(F.explode(F.array("x", "y", "z")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return _per_vertex(vertices, counts, "triangles", 0)


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """Unnormalised PageRank: rank = (1 - d) + d * sum(rank(u) / outdeg(u)) over in-links.

    Every rank starts at 1 - d; rank of vertices without out-links is not passed on.
    Exactly ``rounds`` synchronous rounds.
    """
    base = 1.0 - damping
    e = edges.select("src", "dst")
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = e.join(outdeg, "src").select("src", "dst", (F.lit(damping) / F.col("outdeg")).alias("w"))
    weighted = weighted.repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    ids = vertices.select("id").persist(StorageLevel.MEMORY_AND_DISK)
    rank = ids.select("id", F.lit(base).alias("rank"))
    for r in range(rounds):
        contrib = (
            weighted.join(rank.withColumnRenamed("id", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("s"))
        )
        nxt = ids.join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", (F.lit(base) + F.coalesce(F.col("s"), F.lit(0.0))).alias("rank")
        )
        nxt = cut_lineage(nxt) if (r + 1) % CUT_EVERY == 0 else nxt.persist(StorageLevel.MEMORY_AND_DISK)
        rank = nxt
    return rank.withColumnRenamed("rank", "pagerank")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Weakly connected components named by their smallest vertex id, with sizes.

    Alternates the large-star and small-star edge rewrites (Kiveris et al., 2014)
    until the edge set stops changing; then every component is a star around its
    smallest id. Raises if ``max_rounds`` is reached, never returning a partial answer.
    """
    cur = undirected(edges)
    cur = cut_lineage(cur)
    converged = False
    for r in range(max_rounds):
        nb = both_ways(cur)
        # large star: point every larger neighbour at the smallest of the neighbourhood
        m = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            nb.where(F.col("v") > F.col("u"))
            .join(m, "u")
            .select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b"))
            .where("a != b")
            .distinct()
        )
        # small star: point u and its smaller neighbours at the smallest of them
        nb2 = both_ways(large)
        smaller = nb2.where(F.col("v") < F.col("u"))
        m2 = smaller.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            smaller.join(m2, "u")
            .select(F.col("v").alias("x"), "m")
            .unionByName(m2.select(F.col("u").alias("x"), "m"))
            .select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b"))
            .where("a != b")
            .distinct()
        )
        nxt = cut_lineage(small)
        same = nxt.count() == cur.count() and nxt.exceptAll(cur).isEmpty()
        cur = nxt
        if same:
            converged = True
            break
    if not converged:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    comp = both_ways(cur).groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("id"), F.least("u", "m").alias("component"))
    labelled = vertices.select("id").join(comp, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("id", "component", "component_size")


def communities(vertices: DataFrame, edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Synchronous label propagation over undirected neighbours plus self.

    Each round a vertex takes the label held most often among itself and its
    distinct neighbours; ties go to the smallest label. Exactly ``rounds`` rounds.
    """
    nb = both_ways(undirected(edges))
    ids = vertices.select("id")
    voters = nb.unionByName(ids.select(F.col("id").alias("u"), F.col("id").alias("v"))).persist(StorageLevel.MEMORY_AND_DISK)
    label = ids.select("id", F.col("id").alias("label"))
    for r in range(rounds):
        votes = (
            voters.join(label.select(F.col("id").alias("v"), "label"), "v")
            .groupBy("u", "label")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        nxt = votes.groupBy("u").agg(F.max_by("label", F.struct(F.col("n"), -F.col("label"))).alias("label")).select(
            F.col("u").alias("id"), "label"
        )
        nxt = cut_lineage(nxt) if (r + 1) % CUT_EVERY == 0 else nxt.persist(StorageLevel.MEMORY_AND_DISK)
        label = nxt
    sizes = label.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return label.join(sizes, "label").select("id", F.col("label").alias("community"), "community_size")


def spread_labels(vertices: DataFrame, edges: DataFrame, known: DataFrame) -> DataFrame:
    """(id, label, round): labels spread from the ``known`` vertices (id, label) along links, whatever their direction.

    In each round every vertex that is linked to newly labelled ones takes their
    most frequent label, ties to the smallest. Vertices out of reach keep NULLs.
    """
    nb = both_ways(undirected(edges)).persist(StorageLevel.MEMORY_AND_DISK)
    newest = cut_lineage(known.join(vertices, "id", "left_semi").select("id", "label", F.lit(0).alias("round")))
    done, number = newest, 0
    while not newest.isEmpty():
        number += 1
        votes = nb.join(newest.select(F.col("id").alias("v"), "label"), "v").groupBy(F.col("u").alias("id"), "label").count()
        best = votes.join(done, "id", "left_anti").groupBy("id").agg(F.max_by("label", F.struct("count", -F.col("label"))).alias("label"))
        newest = cut_lineage(best.withColumn("round", F.lit(number)))
        done = done.union(newest)
        if number % CUT_EVERY == 0:
            done = cut_lineage(done)
    nb.unpersist()
    return vertices.select("id").join(done, "id", "left")


def betweenness(
    vertices: DataFrame, edges: DataFrame, sources: DataFrame | None = None, scale: float = 1.0, max_depth: int = 100_000, pairs_at_once: int | None = None
) -> DataFrame:
    """Directed, unnormalised shortest-path betweenness (Brandes), from many sources at once.

    ``sources`` (a frame with ``id``) limits the breadth-first searches; the sum
    of dependencies is multiplied by ``scale`` (1 / sampling rate for estimates).
    All sources are searched together. Only if they reach more than
    ``pairs_at_once`` pairs of a source and a vertex are they split into quarters,
    so the number of searches follows what is reached, not the size of the graph.
    """
    shared_root(vertices.sparkSession)
    numbers = with_row_index(vertices.select("id").distinct(), "id", "number").persist(StorageLevel.MEMORY_AND_DISK)
    n = numbers.count()
    blocks = max(vertices.sparkSession.sparkContext.defaultParallelism, n // VERTICES_PER_BLOCK)
    most = pairs_at_once or blocks * PAIRS_PER_BLOCK
    links = paths.links(paths.numbered_links(edges, numbers), blocks)
    begun = numbers if sources is None else numbers.join(sources, "id", "left_semi")
    begun = begun.select("number", F.col("number").alias("source")).persist(StorageLevel.MEMORY_AND_DISK)
    sums = numbers.select(F.col("number").alias("vertex"), F.lit(0.0).alias("total"))
    waiting = [(1, 0)]
    while waiting:
        shares, share = waiting.pop()
        some = paths.deal(begun.where(F.col("number") % shares == share), blocks)
        levels = paths.search(links, some, n, blocks, max_depth, most if shares < n else n * n)
        if levels is None:
            waiting += [(4 * shares, share + k * shares) for k in range(4)]
        elif len(levels) > 2:
            found = paths.dependencies(levels, n, blocks)
            sums = sums.union(cut_lineage(paths.totals_by_vertex(found, blocks)))
        for level in levels or ():
            level.unpersist()
    for kept in (links, begun):
        kept.unpersist()
    total = sums.groupBy("vertex").agg((F.sum("total") * F.lit(scale)).alias("betweenness"))
    return numbers.join(total, F.col("number") == F.col("vertex")).select("id", "betweenness")
