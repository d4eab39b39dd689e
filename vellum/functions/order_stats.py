"""Distributed order statistics: exact percentiles, prefix sums and dense row indexes.

None of these sorts a whole column in one task or gathers a column on the driver.

* ``exact_percentiles`` narrows all wanted order statistics together by equal-width
  histograms; only bin counts are fetched.
* ``prefix_sums`` and ``with_row_index`` sort rows into range partitions, number them
  there, and add the totals of the earlier partitions (one small row per partition).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.missing import is_number
from vellum.functions.stats import interpolate
from vellum.session import cut_lineage

BINS = 1024


def long_numbers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot ``cols`` to rows ``(c, v)`` keeping only values that are numbers."""
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)]))
    return df.select(pairs.alias("s")).select("s.c", "s.v").where(is_number("v"))


def exact_percentiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict:
    """Exact percentiles with linear interpolation at position ``p * (n - 1)``.

    Values that are NULL or NaN are ignored. Returns ``{col: (n, [value per p])}``
    with ``None`` values when a column has no numbers.

    Each wanted rank starts with its column's whole range. A pass counts, for all
    open ranges at once, the values in ``BINS`` equal bins, and leaves every rank
    with the bin that holds it, until that bin holds one distinct value. Only bin
    counts reach the driver, and a pass always splits the ends of a range apart.
    """
    spark = df.sparkSession
    long = long_numbers(df, cols)
    ends = {r["c"]: r for r in long.groupBy("c").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    ranks = {(c, rank) for c, r in ends.items() for p in probs for rank in (math.floor(p * (r["n"] - 1)), math.ceil(p * (r["n"] - 1)))}
    # Rank -> the range that holds it, and how many values lie below that range.
    place = {(c, rank): (ends[c]["lo"], ends[c]["hi"], 0) for c, rank in ranks}
    while True:
        ranges = sorted({(c, *place[c, rank]) for c, rank in ranks if place[c, rank][0] != place[c, rank][1]})
        if not ranges:
            break
        table = spark.createDataFrame([(t, *r[:3]) for t, r in enumerate(ranges)], "t int, c int, lo double, hi double")
        # Halves keep the widths finite.
        share = (F.col("v") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
        inner = F.least(F.lit(BINS - 2), F.floor(share * (BINS - 2)) + 1)
        each = F.when(F.col("v") == F.col("lo"), 0).when(F.col("v") == F.col("hi"), BINS - 1).otherwise(inner)
        inside = long.join(F.broadcast(table), "c").where(F.col("v").between(F.col("lo"), F.col("hi")))
        bins: dict[tuple, list] = {}
        for r in inside.groupBy("t", each.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("t", "lo").collect():
            bins.setdefault(ranges[r["t"]], []).append(r)
        for c, rank in ranks:
            below = place[c, rank][2]
            for r in bins.get((c, *place[c, rank]), ()):
                if rank < below + r["n"]:
                    place[c, rank] = (r["lo"], r["hi"], below)
                    break
                below += r["n"]
    out = {}
    for c, name in enumerate(cols):
        n = ends[c]["n"] if c in ends else 0
        spots = [p * (n - 1) for p in probs]
        out[name] = (n, [interpolate(place[c, math.floor(x)][0], place[c, math.ceil(x)][0], x) if n else None for x in spots])
    return out


def _in_order(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """``df`` range-partitioned and sorted by ``keys``; ``_slice`` is a row's partition, ``_at`` its place over all."""
    placed = cut_lineage(df.orderBy(*keys).withColumn("_at", F.monotonically_increasing_id()))
    return placed.withColumn("_slice", F.shiftright("_at", 33))


def prefix_sums(df: DataFrame, order_col: str, sum_cols: list[str], part_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows of the same part with a smaller ``order_col``.

    ``order_col`` must be unique within each part (aggregate duplicates first),
    and ``part_cols`` may not be NULL.
    """
    part_cols = tuple(part_cols)
    placed = _in_order(df, [*part_cols, order_col])
    totals = placed.groupBy(*part_cols, "_slice").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    carry = Window.partitionBy(*part_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part_cols, "_slice", *[F.coalesce(F.sum(f"_t_{c}").over(carry), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    inner = Window.partitionBy(*part_cols, "_slice").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sums = [(F.coalesce(F.sum(c).over(inner), F.lit(0)) + F.col(f"_o_{c}")).alias(f"{c}_before") for c in sum_cols]
    return placed.join(offsets, [*part_cols, "_slice"]).select(*df.columns, *sums)


def with_row_index(df: DataFrame, keys: str | list[str | Column], out: str = "row_index") -> DataFrame:
    """Dense 0-based index in the order of ``keys``, which together must be unique."""
    placed = _in_order(df, keys if isinstance(keys, list) else [keys])
    sizes = placed.groupBy("_slice").count()
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_offset") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(offsets), "_slice").select(*df.columns, place.alias(out))
