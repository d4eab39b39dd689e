"""Repeatable sampling, rebalancing, splitting and class weighting.

Every random choice is a draw from ``purpose:seed:key`` (see
``vellum.functions.draws``), so results do not depend on partitioning, retries
or executor loss, and copies of one key always share a fate. All operators are
single narrow passes; rebalancing never unions per-class branches, so the input
is scanned once however many classes there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.draws import uniform


def _rate_column(label: str, rates: dict, default: float = 1.0) -> Column:
    if not rates:
        return F.lit(float(default))
    pairs = []
    for k, v in rates.items():
        pairs += [F.lit(float(k)), F.lit(float(v))]
    return F.coalesce(F.create_map(*pairs)[F.col(label).cast("double")], F.lit(float(default)))


def undersample(df: DataFrame, label: str, fractions: dict, key: str, seed: int = 7) -> DataFrame:
    """Bernoulli sample without replacement: each row of class c stays with chance fractions[c].

    Classes not listed are kept whole.
    """
    frac = _rate_column(label, fractions)
    return df.where(uniform("sample", seed, key) < frac)


def oversample(df: DataFrame, label: str, factors: dict, copy_col: str = "copy") -> DataFrame:
    """Repeat each row ``factors[label]`` times (default 1), numbering copies 0..k-1."""
    k = _rate_column(label, factors).cast("int")
    return df.select("*", F.posexplode(F.array_repeat(F.lit(0), k)).alias(copy_col, "_z")).drop("_z")


def rebalance(df: DataFrame, label: str, rates: dict, key: str, seed: int = 7, copy_col: str | None = None) -> DataFrame:
    """One pass: a row of rate r appears floor(r) times plus once more with chance r - floor(r).

    A class without a rate keeps rate 1, so no class disappears. Copies of one key
    draw the same number, so the result is repeatable and partition-independent.
    """
    rate = _rate_column(label, rates)
    whole = F.floor(rate)
    k = (whole + F.when(uniform("rebalance", seed, key) < rate - whole, 1).otherwise(0)).cast("int")
    out = df.select("*", F.posexplode(F.array_repeat(F.lit(0), k)).alias("_copy", "_z")).drop("_z")
    return out.withColumnRenamed("_copy", copy_col) if copy_col else out.drop("_copy")


def rates_to_target(class_rows: dict, target: float, max_factor: float | None = None) -> dict:
    """Per-class rate ``min(target / n, max_factor)`` from class sizes (a small dict)."""
    out = {}
    for label, n in class_rows.items():
        if not n:
            continue
        r = target / n
        out[label] = min(r, max_factor) if max_factor is not None else r
    return out


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per class, collected as a small dict (one row per class)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Positional union keeping every duplicate."""
    return reduce(DataFrame.union, dfs)


def train_test_split(df: DataFrame, key: str, weights=(0.8, 0.2), seed: int = 20, sides=("train", "test"), purpose: str = "split") -> DataFrame:
    """Add ``side``: each key falls into the side whose cumulative-weight range holds its draw."""
    total = float(sum(weights))
    u = uniform(purpose, seed, key)
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], sides[:-1]):
        acc += w / total
        expr = (F.when(u < F.lit(acc), F.lit(name)) if expr is None else expr.when(u < F.lit(acc), F.lit(name)))
    expr = expr.otherwise(F.lit(sides[-1])) if expr is not None else F.lit(sides[-1])
    return df.withColumn("side", expr)


def split_batches(df: DataFrame, key: str, n: int = 4, seed: int = 11) -> DataFrame:
    """Add ``shard`` = floor(u * n), drawn apart from the train/test split."""
    return df.withColumn("shard", F.floor(uniform("shard", seed, key) * F.lit(n)).cast("int"))


def class_ratio(df: DataFrame, label: str, positive=1) -> DataFrame:
    """Total, positives, negatives, percent positive and ratio = negatives / total."""
    base = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == F.lit(positive)).alias("positives"))
    return base.select(
        "total",
        "positives",
        (F.col("total") - F.col("positives")).alias("negatives"),
        F.try_divide(F.col("positives") * F.lit(100.0), F.col("total")).alias("percent_positive"),
        F.try_divide((F.col("total") - F.col("positives")).cast("double"), F.col("total")).alias("ratio"),
    )


def class_weights(df: DataFrame, label: str, out: str = "class_weight", positive=1, ratio: float | None = None) -> DataFrame:
    """Positives weigh the negative share; other rows weigh one minus it.

    The share is one number computed by a global aggregate (or passed in, e.g. the
    training share) and applied as a literal, so no join is needed.
    """
    if ratio is None:
        ratio = class_ratio(df, label, positive).first()["ratio"]
    ratio = 0.0 if ratio is None else float(ratio)
    return df.withColumn(out, F.when(F.col(label) == F.lit(positive), F.lit(ratio)).otherwise(F.lit(1.0 - ratio)))
