"""Medical screening records with a binary outcome.

Zero means "not measured" in five of the measures. The jobs turn that sentinel
into a missing value, impute, scale, weight the two classes, select features
by a chi-square test, and compare four binary classifiers by ROC AUC. Every
statistic a model uses (means, deviations, weights, cut points) is fitted on
training rows only; rows repeating a ``screening_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.operators import evaluation as ev
from vellum.operators import features as fe
from vellum.operators import models as mo
from vellum.operators import sampling as sa
from vellum.operators.clean import sentinel_to_missing
from vellum.session import fresh_dir, read_table

KEY = "screening_id"
LABEL = "outcome"
SENTINEL_COLS = ["glucose", "blood_pressure", "skin_thickness", "insulin", "bmi"]
MEASURES = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "pedigree", "age"]
SPLIT_SEED = 20


def screenings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "screenings")


def distinct_screenings(spark: SparkSession, folder: str) -> DataFrame:
    return screenings(spark, folder).dropDuplicates([KEY])


def with_missing(df: DataFrame) -> DataFrame:
    """Sentinel zeros become NULL and all eight measures become double."""
    df = sentinel_to_missing(df, SENTINEL_COLS)
    return df.withColumns({c: F.col(c).cast("double") for c in MEASURES})


def imputed(spark: SparkSession, folder: str) -> DataFrame:
    rows = with_missing(distinct_screenings(spark, folder))
    return fe.impute_mean(rows, MEASURES).select(KEY, *MEASURES, LABEL)


def screening_zero_to_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row, with the five sentinel columns widened to double and 0 turned into NULL."""
    return sentinel_to_missing(screenings(spark, folder), SENTINEL_COLS).select(KEY, *MEASURES, LABEL)


def screening_mean_impute(spark: SparkSession, folder: str) -> DataFrame:
    return imputed(spark, folder)


def screening_feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    rows = imputed(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    return fe.scale_features(rows, MEASURES).select(KEY, *MEASURES, LABEL)


def screening_class_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return sa.class_ratio(distinct_screenings(spark, folder), LABEL)


def screening_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    rows = distinct_screenings(spark, folder)
    return sa.class_weights(rows, LABEL).select(KEY, LABEL, "class_weight")


def screening_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of the outcome ranked by each raw measure, over rows where it is present."""
    rows = with_missing(distinct_screenings(spark, folder))
    long = rows.select(
        LABEL, F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in MEASURES])).alias("s")
    ).select("s.feature", "s.value", LABEL).where(F.col("value").isNotNull())
    return ev.roc_auc(long, LABEL, "value", ("feature",)).select("feature", "rows", "positives", "auc")


def screening_naive_bayes_weights(spark: SparkSession, folder: str, smoothing: float = 1.0) -> DataFrame:
    """Closed-form multinomial naive Bayes: log priors and per-feature log weights per class.

    One grouped aggregate gives each class's row count and feature sums (a row per
    class); the logarithms are taken over that small result. An outcome that no
    screening has still gets its smoothed weights.
    """
    import math

    rows = imputed(spark, folder)
    d = len(MEASURES)
    per_class = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_c"), *[F.sum(c).alias(c) for c in MEASURES]).collect()
    classes = {outcome: dict.fromkeys(["n_c", *MEASURES], 0) for outcome in (0, 1)} | {r[LABEL]: r.asDict() for r in per_class}
    n, out = sum(r["n_c"] for r in classes.values()), []
    for outcome, r in classes.items():
        s_all = sum(r[c] for c in MEASURES)
        prior = math.log((r["n_c"] + 1.0) / (n + len(classes)))
        for c in MEASURES:
            out.append((outcome, c, math.log((r[c] + smoothing) / (s_all + smoothing * d)), prior))
    return spark.createDataFrame(out, "outcome int, feature string, log_weight double, log_prior double")


def screening_chisq_select(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    rows = imputed(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    tests = fe.chisq_test(rows, MEASURES, LABEL)
    rows.unpersist()
    out = [(c, s, dof, p, bool(p < alpha)) for c, s, dof, p in tests]
    return spark.createDataFrame(out, "feature string, statistic double, df int, p_value double, selected boolean")


class Prepared:
    """Split, impute and weight with statistics fitted on training rows only."""

    def __init__(self, spark: SparkSession, folder: str):
        rows = with_missing(distinct_screenings(spark, folder))
        rows = sa.train_test_split(rows, KEY, (0.8, 0.2), SPLIT_SEED).persist(StorageLevel.MEMORY_AND_DISK)
        train = rows.where("side = 'train'")
        self.means = fe.column_means(train, MEASURES)
        filled = fe.impute_mean(rows, MEASURES, self.means)
        ratio = sa.class_ratio(train, LABEL).first()["ratio"]
        self.rows = sa.class_weights(filled, LABEL, "weight", ratio=ratio).persist(StorageLevel.MEMORY_AND_DISK)
        rows.unpersist()
        self.train = self.rows.where("side = 'train'")
        self.stddevs = fe.column_stddevs(self.train, MEASURES)
        self.chisq = fe.chisq_test(self.train, MEASURES, LABEL)
        self.selected = [c for c, _s, _d, p in self.chisq if p < 0.05]

    def scaled(self) -> DataFrame:
        return fe.scale_features(self.rows, MEASURES, self.stddevs)


def fit_weighted_logistic(prep: Prepared):
    cols = prep.selected or MEASURES
    scaled = prep.scaled()
    model = mo.fit_pipeline(scaled.where("side = 'train'"), cols, mo.logistic_multinomial(LABEL, max_iter=10, elastic_net=0.0, weight="weight", family="binomial"))
    return model, scaled


def screening_weighted_logistic(spark: SparkSession, folder: str) -> DataFrame:
    prep = Prepared(spark, folder)
    model, scaled = fit_weighted_logistic(prep)
    return _binary_scores(model, scaled)


def screening_cutoff_table(spark: SparkSession, folder: str) -> DataFrame:
    """What each risk cut-off from 0 to 100 percent catches and misses among unseen records.

    The best cut-off has the highest sum of recall and specificity.
    """
    prep = Prepared(spark, folder)
    model, scaled = fit_weighted_logistic(prep)
    scored = mo.score(model, scaled.where("side = 'test'"), prob_of="positive").select(F.col(LABEL) == 1, F.col("probability") * 100).toDF("ill", "percent")
    cutoffs = spark.range(0, 101, 5).select(F.col("id").cast("int").alias("cutoff"))
    called = scored.select("ill", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(5))).alias("cutoff"), "percent")
    positive = F.col("percent") >= F.col("cutoff")
    counts = called.groupBy("cutoff").agg(
        F.count_if(positive & F.col("ill")).alias("true_positives"),
        F.count_if(positive & ~F.col("ill")).alias("false_positives"),
        F.count_if(~positive & ~F.col("ill")).alias("true_negatives"),
        F.count_if(~positive & F.col("ill")).alias("false_negatives"),
    )
    table = cutoffs.join(counts, "cutoff", "left").na.fill(0)
    recall = F.try_divide(F.col("true_positives"), F.col("true_positives") + F.col("false_negatives"))
    specificity = F.try_divide(F.col("true_negatives"), F.col("true_negatives") + F.col("false_positives"))
    rank = F.row_number().over(Window.orderBy(F.desc(F.col("recall") + F.col("specificity")), "cutoff"))
    named = table.withColumns({"recall": recall, "specificity": specificity})
    return named.withColumn("best", (rank == 1) & F.col("recall").isNotNull() & F.col("specificity").isNotNull())


def screening_gbt_scores(spark: SparkSession, folder: str) -> DataFrame:
    prep = Prepared(spark, folder)
    model = mo.fit_pipeline(prep.train, MEASURES, mo.gbt(LABEL, 10, 5, 0.1))
    return _binary_scores(model, prep.rows)


def _binary_scores(model, rows: DataFrame) -> DataFrame:
    scored = mo.score(model, rows, prob_of="positive")
    return scored.select(KEY, "side", "probability", F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"))


def screening_model_comparison(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Train and test ROC AUC of four classifiers, every statistic fitted on training rows.

    The chi-square test of each feature on training rows, and whether the weighted
    logistic regression selected it, is written under ``report``.
    """
    prep = Prepared(spark, folder)
    report = report or fresh_dir(spark, "screening_selection")
    spark.createDataFrame(
        [(c, st, d, p, c in prep.selected) for c, st, d, p in prep.chisq],
        "feature string, statistic double, df int, p_value double, selected boolean",
    ).write.mode("overwrite").parquet(report)
    lr, scaled = fit_weighted_logistic(prep)
    models = {
        "weighted_logistic": (lr, scaled),
        "decision_tree": (mo.fit_pipeline(prep.train, MEASURES, mo.decision_tree(LABEL, 5)), prep.rows),
        "naive_bayes": (mo.fit_pipeline(prep.train, MEASURES, mo.naive_bayes(LABEL, 1.0)), prep.rows),
        "gbt": (mo.fit_pipeline(prep.train, MEASURES, mo.gbt(LABEL, 10, 5, 0.1)), prep.rows),
    }
    scored = None
    for name, (model, rows) in models.items():
        s = mo.score(model, rows, prob_of="positive").select(F.lit(name).alias("model"), "side", LABEL, "probability")
        scored = s if scored is None else scored.unionByName(s)
    return ev.roc_auc(scored, LABEL, "probability", ("model", "side")).select("model", "side", "rows", "auc")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables that state what several jobs return.

_DISTINCT_SQL = "d AS (SELECT DISTINCT ON (screening_id) * FROM screenings)"
_MISSING_SQL = (
    "m AS (SELECT screening_id, pregnancies::DOUBLE AS pregnancies, "
    + ", ".join(f"CASE WHEN {c} = 0 THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in SENTINEL_COLS)
    + ", pedigree::DOUBLE AS pedigree, age::DOUBLE AS age, outcome FROM d)"
)
_MEANS_SQL = "means AS (SELECT " + ", ".join(f"avg({c}) AS {c}" for c in MEASURES) + " FROM m)"
_IMPUTED_SQL = (
    f"{_DISTINCT_SQL}, {_MISSING_SQL}, {_MEANS_SQL}, imputed AS (SELECT m.screening_id, "
    + ", ".join(f"coalesce(m.{c}, means.{c}) AS {c}" for c in MEASURES)
    + ", m.outcome FROM m, means)"
)

ZERO_TO_MISSING_SQL = (
    "SELECT screening_id, pregnancies, "
    + ", ".join(f"CASE WHEN {c} = 0 THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in SENTINEL_COLS)
    + ", pedigree, age, outcome FROM screenings"
)

MEAN_IMPUTE_SQL = f"WITH {_IMPUTED_SQL} SELECT * FROM imputed"

FEATURE_SCALING_SQL = (
    f"WITH {_IMPUTED_SQL} SELECT screening_id, "
    + ", ".join(f"CASE WHEN sd.{c} > 0 THEN i.{c} / sd.{c} ELSE 0.0 END AS {c}" for c in MEASURES)
    + ", outcome FROM imputed i, (SELECT "
    + ", ".join(f"stddev_samp({c}) AS {c}" for c in MEASURES)
    + " FROM imputed) sd"
)

CLASS_RATIO_SQL = f"""WITH {_DISTINCT_SQL}
SELECT count(*) AS total, count(*) FILTER (WHERE outcome = 1) AS positives,
  count(*) - count(*) FILTER (WHERE outcome = 1) AS negatives,
  100.0 * count(*) FILTER (WHERE outcome = 1) / count(*) AS percent_positive,
  (count(*) - count(*) FILTER (WHERE outcome = 1))::DOUBLE / count(*) AS ratio FROM d"""

CLASS_WEIGHTS_SQL = f"""WITH {_DISTINCT_SQL}, r AS (SELECT count(*) FILTER (WHERE outcome <> 1 OR outcome IS NULL)::DOUBLE / count(*) AS ratio FROM d)
SELECT screening_id, outcome, CASE WHEN outcome = 1 THEN r.ratio ELSE 1 - r.ratio END AS class_weight FROM d, r"""

FEATURE_AUC_SQL = (
    f"WITH {_DISTINCT_SQL}, {_MISSING_SQL}, long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value, outcome FROM m WHERE {c} IS NOT NULL" for c in MEASURES)
    + """), ranked AS (
  SELECT feature, outcome, rank() OVER (PARTITION BY feature ORDER BY value)
         + (count(*) OVER (PARTITION BY feature, value) - 1) / 2.0 AS mid FROM long)
SELECT feature, count(*) AS rows, count(*) FILTER (WHERE outcome = 1) AS positives,
  CASE WHEN count(*) FILTER (WHERE outcome = 1) > 0 AND count(*) FILTER (WHERE outcome <> 1) > 0 THEN
    (sum(mid) FILTER (WHERE outcome = 1) - count(*) FILTER (WHERE outcome = 1) * (count(*) FILTER (WHERE outcome = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE outcome = 1) * count(*) FILTER (WHERE outcome <> 1)) END AS auc
FROM ranked GROUP BY feature"""
)

NAIVE_BAYES_SQL = (
    f"WITH {_IMPUTED_SQL}, c AS (SELECT outcome, count(*) AS n_c, "
    + ", ".join(f"sum({c}) AS {c}" for c in MEASURES)
    + " FROM imputed GROUP BY outcome), tot AS (SELECT sum(n_c) AS n, count(*) AS k FROM c), long AS ("
    + " UNION ALL ".join(f"SELECT outcome, '{c}' AS feature, {c} AS s, " + " + ".join(MEASURES) + " AS s_all, n_c FROM c" for c in MEASURES)
    + ") SELECT outcome, feature, ln((s + 1) / (s_all + 8)) AS log_weight, ln((n_c + 1.0) / (tot.n + tot.k)) AS log_prior FROM long, tot"
)
