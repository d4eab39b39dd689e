"""Profiling: shapes, schemas, missing counts, summaries, correlations, quantiles.

Every profile is a single aggregate pass (or two for exact quantiles) returning
one small row per column; nothing is converted to pandas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.missing import is_floating, is_number
from vellum.functions.order_stats import exact_percentiles, long_numbers, prefix_sums
from vellum.session import cut_lineage


def _rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, stored row count (repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.col("rows"), F.lit(len(df.columns)).cast("int").alias("columns")
    )


def schema_report(df: DataFrame, name: str) -> DataFrame:
    """Name, 1-based position, lower-case Spark SQL type name and nullability of each column."""
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString().lower(), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    return _rows(
        df.sparkSession, rows, "table_name string, column_name string, position int, data_type string, nullable boolean"
    )


def missing_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL and NaN counts per column, kept apart; ``n_nan`` is NULL for non-floating columns."""
    cols = cols or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null{i}"))
        if is_floating(types[c]):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan{i}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"nan{i}"))
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"null{i}").alias("n_null"), F.col(f"nan{i}").alias("n_nan"))
                for i, c in enumerate(cols)
            ]
        )
    )
    return wide.select(stacked.alias("s")).select("s.*")


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per column over values neither NULL nor NaN."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(is_number(c), F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("count"),
                    F.col(f"m{i}").alias("mean"),
                    F.col(f"s{i}").alias("stddev"),
                    F.col(f"lo{i}").alias("min"),
                    F.col(f"hi{i}").alias("max"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return wide.select(stacked.alias("s")).select("s.*")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, each pair over rows where both values are numbers.

    r is NULL when fewer than two rows qualify or a standard deviation is 0, and
    never raises. Each row is unpivoted into one (pair, x, y) row per unordered
    pair, so a single grouped aggregate (with map-side partial aggregation)
    computes every pair's co-moments.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    typed = df.select(*[F.when(is_number(c), F.col(c).cast("double")).alias(c) for c in cols])
    exploded = typed.select(
        F.explode(F.array(*[F.struct(F.lit(j).alias("p"), F.col(a).alias("x"), F.col(b).alias("y")) for j, (a, b) in enumerate(pairs)])).alias("s")
    ).select("s.p", "s.x", "s.y").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = exploded.groupBy("p").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("c"), F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy")
    )
    names = df.sparkSession.createDataFrame(
        [(j, a, b) for j, (a, b) in enumerate(pairs)] + [(j, b, a) for j, (a, b) in enumerate(pairs) if a != b],
        "p int, col_a string, col_b string",
    )
    r = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0), F.try_divide(F.col("c"), F.col("sx") * F.col("sy")))
    return names.join(stats, "p", "left").select(
        "col_a", "col_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), r.alias("r")
    )


def boxplot_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact quartiles, 1.5 IQR fences and outlier counts per column."""
    spark = df.sparkSession
    pct = exact_percentiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        n, (q1, med, q3) = pct[c]
        if n == 0:
            rows.append((c, 0, None, None, None, None, None, None))
        else:
            iqr = q3 - q1
            rows.append((c, n, q1, med, q3, iqr, q1 - 1.5 * iqr, q3 + 1.5 * iqr))
    fences = _rows(
        spark,
        rows,
        "column_name string, n bigint, q1 double, median double, q3 double, iqr double, lower double, upper double",
    )
    # Outlier counts need the fences: one more aggregate pass over the table.
    aggs = []
    for i, (c, n, q1, med, q3, iqr, lo, hi) in enumerate(rows):
        v = F.when(is_number(c), F.col(c).cast("double"))
        if n == 0:
            aggs += [F.lit(0).cast("long").alias(f"b{i}"), F.lit(0).cast("long").alias(f"a{i}")]
        else:
            aggs += [F.count_if(v < F.lit(lo)).alias(f"b{i}"), F.count_if(v > F.lit(hi)).alias(f"a{i}")]
    wide = df.agg(*aggs)
    counts = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"b{i}").alias("n_below"), F.col(f"a{i}").alias("n_above"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s")
    ).select("s.*")
    return fences.join(counts, "column_name")


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float], rank_error: float = 0.001) -> DataFrame:
    """Sketch quantiles per column: each value's rank is within ``rank_error * n`` of ``p * n``.

    ``percentile_approx`` with accuracy A bounds the rank error by n / A; A is set
    to ten times ``1 / rank_error`` for margin. One pass, constant memory per column.
    """
    acc = int(10 / rank_error)
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(is_number(c), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, probs, acc).alias(f"q{i}")]
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        for j, p in enumerate(probs):
            structs.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(float(p)).alias("p"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"q{i}")[j].alias("value"),
                )
            )
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def profile_report(df: DataFrame, name: str) -> DataFrame:
    """Per column: type, rows, NULLs, NaNs (floating only) and distinct non-NULL values.

    Distinct counts are exact: NaN counts as one value, strings compare exactly and
    timestamps to the microsecond. One aggregate pass per table.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null{i}"))
        aggs.append(F.count_if(F.isnan(c)).alias(f"nan{i}") if is_floating(types[c]) else F.lit(None).cast("long").alias(f"nan{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit(types[c].simpleString().lower()).alias("data_type"),
            F.col("rows").alias("rows"),
            F.col(f"null{i}").alias("n_null"),
            F.col(f"nan{i}").alias("n_nan"),
            F.col(f"d{i}").alias("n_distinct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def drift(reference: DataFrame, arriving: DataFrame, group: str, cols: list[str]) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of each group's columns against the whole reference.

    Returns (``group``, measure, rows, missing, ks, drifted), the last at the 5%
    level; NULL and NaN count as missing, and without values on both sides the last
    two are NULL. The shares of values below can only be furthest apart at a value
    of the group or just before it, so only those are compared.
    """
    names = F.element_at(F.array(*map(F.lit, cols)), F.col("c") + 1).alias("measure")
    stored = long_numbers(reference, cols).groupBy("c", "v").agg(F.count("*").alias("stored"))
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.when(is_number(c), F.col(c).cast("double")).alias("v")) for i, c in enumerate(cols)]))
    own = arriving.select(F.col(group).alias("group"), pairs.alias("s")).groupBy("group", "s.c", "s.v").agg(F.count("*").alias("own"))
    own = cut_lineage(own)
    sizes = own.groupBy("group", "c").agg(F.sum("own").alias("rows"), F.sum(F.when(F.col("v").isNull(), F.col("own")).otherwise(0)).alias("missing"))
    totals = stored.groupBy("c").agg(F.sum("stored").alias("m"))
    values = own.where("v is not null")
    # A value that only the arriving rows hold has no stored rows, but a place among them.
    places = stored.union(values.select("c", "v", F.lit(0).cast("long"))).groupBy("c", "v").agg(F.sum("stored").alias("stored"))
    below = prefix_sums(places, "v", ["stored"], ("c",))
    both = prefix_sums(values, "v", ["own"], ("group", "c")).join(below, ["c", "v"]).join(sizes, ["group", "c"]).join(F.broadcast(totals), "c")
    n = F.col("rows") - F.col("missing")
    before = F.abs(F.col("own_before") / n - F.col("stored_before") / F.col("m"))
    after = F.abs((F.col("own_before") + F.col("own")) / n - (F.col("stored_before") + F.col("stored")) / F.col("m"))
    ks = both.groupBy("group", "c").agg(F.max(F.greatest(before, after)).alias("ks"), F.max(1.358 * F.sqrt(1 / n + 1 / F.col("m"))).alias("limit"))
    return sizes.join(ks, ["group", "c"], "left").select(F.col("group").alias(group), names, "rows", "missing", "ks", (F.col("ks") > F.col("limit")).alias("drifted"))
