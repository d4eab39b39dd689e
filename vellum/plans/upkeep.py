"""Keeping the scribe model sound: doubtful labels, and new training pages.

The label audit finds stored pages whose scribe may be wrong. The refresh
retrains the model in use with newly arrived pages, and puts the retrained one
in its place only if it does better on the newest files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.missing import all_numbers, clean_label
from vellum.functions.order_stats import with_row_index
from vellum.operators import evaluation as ev
from vellum.operators import features as fe
from vellum.operators import models as mo
from vellum.operators import sampling as sa
from vellum.operators.crossfit import cross_fitted_scores, with_fold
from vellum.plans import scribe
from vellum.plans.scribe import FIXED_RATES, KEY, LABEL, MEASURES, OUTLIER_UPPER, REBALANCE_SEED
from vellum.session import fresh_dir, read_table
from vellum.sources.model_store import ModelStore

FOLDS = 5
FOLD_SEED = 5


def fit_forest(train: DataFrame, key: str = KEY):
    """The scoring forest on rebalanced rows; ``key`` decides which rows the rebalancing keeps."""
    return mo.fit_pipeline(sa.rebalance(train, LABEL, FIXED_RATES, key, REBALANCE_SEED), MEASURES, mo.random_forest(LABEL, 10, 10))


def author_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned page with the scribe that a model sees in it which never saw the page; suspect if that is another one."""
    cleaned = scribe.cleaned_once(spark, folder)
    labels = fe.label_order(cleaned, "author")
    rows = with_fold(cleaned.withColumn(LABEL, fe.index_column(labels, "author")), MEASURES, FOLDS, FOLD_SEED)
    scored = cross_fitted_scores(rows, LABEL, FOLDS, fit_forest)
    predicted = F.get(F.lit(labels).cast("array<string>"), F.col("predicted_index"))
    return scored.select(
        KEY,
        "fold",
        "author",
        predicted.alias("predicted"),
        F.col("label_probability").alias("author_probability"),
        "predicted_probability",
        F.coalesce(predicted != F.col("author"), F.lit(False)).alias("suspect"),
    )


def start_model_store(spark: SparkSession, folder: str, root: str) -> ModelStore:
    """A store whose model in use is the scoring pipeline trained on the stored pages."""
    store = ModelStore(spark, root)
    prep, model = scribe.fit_scoring_pipeline(spark, folder)
    training = prep.train().select(F.col(KEY).cast("string").alias("row_key"), *MEASURES, LABEL)
    store.use(store.add(model, prep.labels, training))
    prep.rows.unpersist()
    return store


def usable_arrivals(pages: DataFrame, labels: list[str]) -> DataFrame:
    """Arrived pages with all measures, no outlier and a known scribe; equal ones count once, in the first file by name."""
    known = pages.withColumn("author", clean_label("author")).withColumn(LABEL, fe.index_column(labels, "author"))
    usable = known.where(F.col(LABEL).isNotNull() & all_numbers(MEASURES) & (F.col("f2") < OUTLIER_UPPER))
    return usable.groupBy(*MEASURES, LABEL).agg(F.min("file_name").alias("file_name"))


def first_test_file(pages: DataFrame) -> str | None:
    """The first of the newest quarter of file names, rounded up; None without files."""
    names = with_row_index(pages.select("file_name").distinct(), "file_name", "at")
    count = names.count()
    return names.where(F.col("at") == count - -(-count // 4)).select("file_name").first()[0] if count else None


def refresh_model(store: ModelStore, pages: DataFrame) -> DataFrame:
    """Retrain the model in use with all but the newest arrived files, and use the better of both models.

    Returns training rows, test rows and accuracy on the newest quarter of the files
    for both, and which is in use from now on. Equal accuracy keeps the old one.
    """
    version = store.current()
    labels, training = store.labels(version), store.training(version)
    rows = usable_arrivals(pages, labels).persist(StorageLevel.MEMORY_AND_DISK)
    cut = first_test_file(pages)
    test, older = rows.where(F.col("file_name") >= F.lit(cut)), rows.where(F.col("file_name") < F.lit(cut))
    named = older.select(F.concat_ws(":", "file_name", *MEASURES).alias("row_key"), *MEASURES, LABEL)
    extended = training.unionByName(named)
    retrained = fit_forest(extended, "row_key")
    sizes = {"saved": training.count(), "retrained": extended.count()}
    tested = test.count()
    right = {name: ev.accuracy(mo.score(model, test), LABEL) for name, model in (("saved", store.model(version)), ("retrained", retrained))}
    better = bool(tested) and right["retrained"] > right["saved"]
    if better:
        store.use(store.add(retrained, labels, extended))
    rows.unpersist()
    found = [(name, sizes[name], tested, right[name], better == (name == "retrained")) for name in sizes]
    return store.spark.createDataFrame(found, "model string, train_rows bigint, test_rows bigint, accuracy double, kept boolean")


def author_model_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Train and store the scoring model, then refresh it with the incoming pages."""
    store = start_model_store(spark, folder, root or fresh_dir(spark, "model_store"))
    return refresh_model(store, read_table(spark, folder, "incoming_pages"))
