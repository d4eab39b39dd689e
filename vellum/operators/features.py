"""Feature engineering: label indexing, imputation, scaling, selection, projection.

Fitted state (a label list, column means, standard deviations, cut points,
principal axes) is always model-sized and is computed by one aggregate pass
over the data; applying it is a narrow projection with literal constants.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.missing import is_number
from vellum.functions.order_stats import exact_percentiles, with_row_index

MAX_LABELS = 10_000


def label_order(df: DataFrame, label: str) -> list[str]:
    """Labels by falling row count, ties in alphabetical order (NULL labels ignored).

    The vocabulary is fetched with a size check: more than ``MAX_LABELS`` distinct
    labels is a modelling error for these classifiers and raises.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).count()
    ranked = counts.orderBy(F.desc("count"), F.asc(label)).limit(MAX_LABELS + 1).collect()
    if len(ranked) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct labels in {label}")
    return [r[label] for r in ranked]


def with_label_index(df: DataFrame, label: str, out: str = "label_index") -> DataFrame:
    """Add each row's 0-based label index: labels by falling row count, ties alphabetical, NULL for a NULL label.

    The index is a table joined to the rows, so there may be any number of labels.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).count()
    ranked = with_row_index(counts, [F.desc("count"), F.asc(label)], out)
    return df.join(ranked.select(label, F.col(out).cast("double")), label, "left").select(*df.columns, out)


def index_column(labels: list[str], label: str) -> Column:
    """Label -> 0-based double index through a literal map (NULL for unknown labels)."""
    if not labels:
        return F.lit(None).cast("double")
    pairs = []
    for i, lab in enumerate(labels):
        pairs += [F.lit(lab), F.lit(float(i))]
    return F.create_map(*pairs)[F.col(label)]


def label_indexer_model(labels: list[str], label: str, out: str = "label_index") -> StringIndexerModel:
    """An MLlib indexer holding ``labels``, saved beside a pipeline for decoding."""
    return StringIndexerModel.from_labels(labels, inputCol=label, outputCol=out, handleInvalid="keep")


def column_means(df: DataFrame, cols: list[str]) -> dict:
    """Mean of each column over its non-missing values (one aggregate pass)."""
    row = df.agg(*[F.avg(F.when(is_number(c), F.col(c).cast("double"))).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean(df: DataFrame, cols: list[str], means: dict | None = None) -> DataFrame:
    """Cast to double and fill missing values with the (given or computed) column mean."""
    means = means if means is not None else column_means(df, cols)
    return df.withColumns(
        {
            c: F.when(is_number(c), F.col(c).cast("double")).otherwise(
                F.lit(means[c]).cast("double") if means[c] is not None else F.lit(None).cast("double")
            )
            for c in cols
        }
    )


def column_stddevs(df: DataFrame, cols: list[str]) -> dict:
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def scale_features(df: DataFrame, cols: list[str], stddevs: dict | None = None) -> DataFrame:
    """Divide by the sample standard deviation without centring; a zero deviation gives 0.0."""
    stddevs = stddevs if stddevs is not None else column_stddevs(df, cols)
    out = {}
    for c in cols:
        s = stddevs[c]
        out[c] = F.col(c).cast("double") / F.lit(s) if s else F.lit(0.0)
    return df.withColumns(out)


def decile_cuts(df: DataFrame, cols: list[str]) -> dict:
    """Exact 0.1 .. 0.9 percentiles of each column (linear interpolation)."""
    probs = [i / 10 for i in range(1, 10)]
    pct = exact_percentiles(df, cols, probs)
    return {c: sorted(v for v in pct[c][1] if v is not None) for c in cols}


def bin_column(c: str, cuts: list[float]) -> Column:
    """Bin = number of cut points strictly below the value."""
    expr = F.lit(0)
    for cut in cuts:
        expr = expr + F.when(F.col(c) > F.lit(cut), 1).otherwise(0)
    return expr


def chisq_test(df: DataFrame, cols: list[str], label: str) -> list[tuple]:
    """Pearson chi-square of each decile-binned column against a numeric ``label``.

    Returns ``(feature, statistic, df, p_value)`` per column; a column with a
    single bin has statistic 0, no degrees of freedom and p-value 1.
    """
    cuts = decile_cuts(df, cols)
    binned = df.select(F.col(label).cast("double").alias("y"), *[bin_column(c, cuts[c]).cast("double").alias(f"bin_{i}") for i, c in enumerate(cols)])
    table = VectorAssembler(inputCols=[f"bin_{i}" for i in range(len(cols))], outputCol="bins").transform(binned)
    tests = {r["featureIndex"]: r for r in ChiSquareTest.test(table, "bins", "y", flatten=True).collect()}
    return [(c, float(tests[i]["statistic"]), int(tests[i]["degreesOfFreedom"]), float(tests[i]["pValue"])) for i, c in enumerate(cols)]


def variances(df: DataFrame, cols: list[str]) -> dict:
    row = df.agg(*[F.var_samp(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def mutual_information(table: dict) -> float:
    """Mutual information in nats of a sparse joint count table."""
    total = sum(table.values())
    if total == 0:
        return 0.0
    pa: dict = {}
    pb: dict = {}
    for (a, b), n in table.items():
        pa[a] = pa.get(a, 0) + n
        pb[b] = pb.get(b, 0) + n
    mi = 0.0
    for (a, b), n in table.items():
        if n:
            mi += n / total * math.log(n * total / (pa[a] * pb[b]))
    return max(0.0, mi)


def mrmr_select(df: DataFrame, cols: list[str], label: str, n: int = 5) -> list[tuple]:
    """Greedy minimum-redundancy maximum-relevance selection on decile bins.

    All joint count tables (each column with the label, and each pair of columns)
    come from one grouped aggregate; the greedy search runs over that small result.
    Returns ``(rank, feature, relevance, score)``.
    """
    cuts = decile_cuts(df, cols)
    binned = df.select(F.col(label).cast("double").alias("_y"), *[bin_column(c, cuts[c]).cast("double").alias(f"_b{i}") for i, c in enumerate(cols)])
    pair_structs = [F.struct(F.lit(f"y{i}").alias("p"), F.col(f"_b{i}").alias("a"), F.col("_y").alias("b")) for i in range(len(cols))]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            pair_structs.append(F.struct(F.lit(f"{i}_{j}").alias("p"), F.col(f"_b{i}").alias("a"), F.col(f"_b{j}").alias("b")))
    cells = binned.select(F.explode(F.array(*pair_structs)).alias("s")).groupBy("s.p", "s.a", "s.b").count().collect()
    tables: dict[str, dict] = {}
    for r in cells:
        tables.setdefault(r["p"], {})[(r["a"], r["b"])] = r["count"]
    relevance = {i: mutual_information(tables.get(f"y{i}", {})) for i in range(len(cols))}

    def redundancy(i: int, j: int) -> float:
        a, b = min(i, j), max(i, j)
        return mutual_information(tables.get(f"{a}_{b}", {}))

    picked: list[int] = []
    out = []
    for rank in range(1, min(n, len(cols)) + 1):
        best, best_score = None, None
        for i in range(len(cols)):
            if i in picked:
                continue
            score = relevance[i] if not picked else relevance[i] - sum(redundancy(i, s) for s in picked) / len(picked)
            if best_score is None or score > best_score + 1e-15:
                best, best_score = i, score
        picked.append(best)
        out.append((rank, cols[best], float(relevance[best]), float(best_score)))
    return out


def principal_axes(df: DataFrame, cols: list[str], k: int = 2) -> tuple[list[float], list[list[float]], list[float]]:
    """Means, the top-k eigenvectors of the sample covariance, and their eigenvalues.

    The d x d covariance comes from one aggregate of ``covar_samp`` over all pairs;
    each axis is signed so that its largest-magnitude entry is positive.
    """
    d = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c{i}_{j}"] or 0.0
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")[:k]
    axes = []
    for o in order:
        v = vecs[:, o]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append([float(x) for x in v])
    means = [row[f"m{i}"] for i in range(d)]
    return means, axes, [float(vals[o]) for o in order]


def project(df: DataFrame, cols: list[str], means: list[float], axes: list[list[float]], names: list[str]) -> DataFrame:
    """Centred projections onto the given axes, as plain Column arithmetic."""
    out = {}
    for name, axis in zip(names, axes):
        expr = F.lit(0.0)
        for c, m, w in zip(cols, means, axis):
            expr = expr + (F.col(c) - F.lit(m)) * F.lit(w)
        out[name] = expr
    return df.withColumns(out)


def embed_2d(df: DataFrame, cols: list[str], names=("x", "y")) -> DataFrame:
    """Principal-component coordinates: keeps variance, not neighbourhoods."""
    means, axes, _ = principal_axes(df, cols, 2)
    return project(df, cols, means, axes, list(names))
