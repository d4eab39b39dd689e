"""Scribe identification: measured manuscript pages labelled by scribe.

The jobs here clean the page table, index and rebalance the twelve skewed
scribe classes, and train, compare and inspect classifiers. They share one
preparation:

1. one row per ``sample_id`` (re-delivered rows are exact copies);
2. label = ``author`` trimmed and lower-cased, NULL or empty labels dropped;
3. rows with ``f2 >= 350`` or any NULL/NaN measure dropped;
4. labels indexed 0, 1, ... by falling row count, ties alphabetical;
5. an 80/20 split by a repeatable draw from ``sample_id``;
6. rebalancing of the training side only, after the split, so copies of one page
   never sit on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions.draws import uniform_sql
from vellum.functions.missing import all_numbers, clean_label, is_number, nan_sql, number_sql
from vellum.operators import evaluation as ev
from vellum.operators import features as fe
from vellum.operators import models as mo
from vellum.operators import profile as pr
from vellum.operators import sampling as sa
from vellum.operators.clean import filter_class, filter_outliers
from vellum.operators.neighbour_graph import approximate_knn
from vellum.session import cut_lineage, fresh_dir, read_table

MEASURES = [f"f{i}" for i in range(1, 11)]
KEY = "sample_id"
LABEL = "label_index"
OUTLIER_UPPER = 350.0
SPLIT_SEED = 20
REBALANCE_SEED = 7

# Per-class rebalancing rates by label index 0..11, as used for the scribe data:
# keep 24% of class 0 and 53% of class 1, repeat classes 2..11 this many times.
FIXED_RATES = {0: 0.24, 1: 0.53, 2: 1, 3: 1, 4: 2, 5: 2, 6: 2, 7: 3, 8: 4, 9: 8, 10: 17, 11: 170}
# Oversampling factors alone (classes 2..11); classes 0 and 1 keep factor 1.
OVERSAMPLE_FACTORS = {2: 1, 3: 1, 4: 2, 5: 2, 6: 2, 7: 3, 8: 4, 9: 8, 10: 17, 11: 170}
# Bernoulli fractions alone for the two largest classes.
UNDERSAMPLE_FRACTIONS = {0: 0.24, 1: 0.53}

MODEL_NAMES = ["logistic_regression", "decision_tree", "random_forest"]


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_samples")


def clean_pages(raw: DataFrame) -> DataFrame:
    """One row per sample_id with a usable label and ten usable measures; ``author`` cleaned."""
    return (
        raw.withColumn("author", clean_label("author"))
        .where(F.col("author").isNotNull() & (F.col("author") != ""))
        .where(is_number("f2") & (F.col("f2") < OUTLIER_UPPER))
        .where(all_numbers(MEASURES))
        .dropDuplicates([KEY])
    )


@dataclass
class Prepared:
    rows: DataFrame  # sample_id, f1..f10, author, label_index, side
    labels: list[str]

    def train(self) -> DataFrame:
        return self.rows.where(F.col("side") == "train")

    def test(self) -> DataFrame:
        return self.rows.where(F.col("side") == "test")


def cleaned_once(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned pages, stored in the checkpoint folder so that a job cleans and de-duplicates the table once."""
    return cut_lineage(clean_pages(pages(spark, folder)))


def indexed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return fe.with_label_index(cleaned_once(spark, folder), "author", LABEL)


def prepare(spark: SparkSession, folder: str, weights=(0.8, 0.2), seed: int = SPLIT_SEED, purpose: str = "split") -> Prepared:
    cleaned = cleaned_once(spark, folder)
    labels = fe.label_order(cleaned, "author")
    rows = cleaned.withColumn(LABEL, fe.index_column(labels, "author"))
    rows = sa.train_test_split(rows, KEY, weights, seed, purpose=purpose).persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(rows, labels)


def rebalanced_train(prep: Prepared, rates: dict | None = None) -> DataFrame:
    return sa.rebalance(prep.train(), LABEL, FIXED_RATES if rates is None else rates, KEY, REBALANCE_SEED)


def fit_three(train: DataFrame, cols: list[str] | None = None, depth: int = 20) -> dict:
    cols = cols or MEASURES
    own = not train.is_cached  # a caller's cache stays the caller's
    if own:
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
    estimators = [mo.logistic_multinomial(LABEL), mo.decision_tree(LABEL, depth), mo.random_forest(LABEL, 10, depth)]
    fitted = mo.side_by_side([partial(mo.fit_pipeline, train, cols, e) for e in estimators])
    if own:
        train.unpersist()
    return dict(zip(MODEL_NAMES, fitted))


def _scores(model, prep: Prepared) -> DataFrame:
    scored = mo.score(model, prep.rows)
    return scored.select(KEY, "side", F.col(LABEL).cast("int").alias("label_index"), "predicted_index", "probability")


# ---------------------------------------------------------------- simple jobs


def page_outlier_filter(spark: SparkSession, folder: str, upper: float = OUTLIER_UPPER) -> DataFrame:
    """Stored rows whose f2 is a number strictly below ``upper``."""
    return filter_outliers(pages(spark, folder), "f2", upper)


def scribe_class_filter(spark: SparkSession, folder: str, scribe: str = "calder") -> DataFrame:
    """Stored rows of one scribe, matching without regard to case or surrounding blanks."""
    return filter_class(pages(spark, folder), "author", scribe)


def scribe_label_index(spark: SparkSession, folder: str) -> DataFrame:
    rows = indexed_pages(spark, folder)
    return rows.select(KEY, "author", LABEL)


def page_feature_vectors(spark: SparkSession, folder: str, rejected_path: str | None = None) -> DataFrame:
    """Pack f1..f10 into an array per distinct page; pages with a missing measure are set aside.

    The rejected sample_ids are written to ``rejected_path`` (a fresh folder when not given).
    """
    distinct = pages(spark, folder).dropDuplicates([KEY])
    ok = all_numbers(MEASURES)
    rejected_path = rejected_path or fresh_dir(spark, "rejected_pages")
    distinct.where(~ok).select(KEY).write.mode("overwrite").parquet(rejected_path)
    return distinct.where(ok).select(KEY, F.array(*[F.col(c) for c in MEASURES]).alias("features"), "author")


def page_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored rows by sample_id (a top-k: each task keeps only n rows)."""
    return pages(spark, folder).orderBy(KEY).limit(n)


def page_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pr.missing_counts(pages(spark, folder))


def page_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pr.describe_columns(pages(spark, folder), MEASURES)


def page_feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return pr.correlation_matrix(pages(spark, folder), MEASURES)


def page_boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pr.boxplot_stats(pages(spark, folder), MEASURES)


def page_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return pr.approx_quantiles(pages(spark, folder), MEASURES, [0.01, 0.25, 0.5, 0.75, 0.99], 0.001)


def scribe_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label as stored, and per cleaned label with its index."""
    raw = pages(spark, folder)
    stored = raw.groupBy("author").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("raw").alias("stage"), "author", F.lit(None).cast("int").alias("label_index"), "rows"
    )
    cleaned = indexed_pages(spark, folder)
    clean = cleaned.groupBy("author", LABEL).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("clean").alias("stage"), "author", F.col(LABEL).cast("int").alias("label_index"), "rows"
    )
    return stored.unionByName(clean)


def page_variance_select(spark: SparkSession, folder: str, threshold: float = 0.0) -> DataFrame:
    rows = indexed_pages(spark, folder)
    var = fe.variances(rows, MEASURES)
    out = [(c, var[c], bool(var[c] is not None and var[c] > threshold)) for c in MEASURES]
    return spark.createDataFrame(out, "feature string, variance double, kept boolean")


def page_mrmr_select(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    rows = indexed_pages(spark, folder)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    picked = fe.mrmr_select(rows, MEASURES, LABEL, n)
    rows.unpersist()
    return spark.createDataFrame(picked, "rank int, feature string, relevance double, score double")


def page_embedding_2d(spark: SparkSession, folder: str) -> DataFrame:
    rows = indexed_pages(spark, folder)
    return fe.embed_2d(rows, MEASURES).select(KEY, "x", "y")


def incoming_page_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each arriving file's measures lie from those of the stored pages."""
    return pr.drift(pages(spark, folder).dropDuplicates([KEY]), read_table(spark, folder, "incoming_pages"), "file_name", MEASURES)


# ------------------------------------------------------------ sampling jobs


def page_undersample(spark: SparkSession, folder: str, seed: int = REBALANCE_SEED) -> DataFrame:
    rows = indexed_pages(spark, folder)
    return sa.undersample(rows, LABEL, UNDERSAMPLE_FRACTIONS, KEY, seed).select(KEY, LABEL, *MEASURES)


def page_oversample(spark: SparkSession, folder: str) -> DataFrame:
    rows = indexed_pages(spark, folder)
    return sa.oversample(rows, LABEL, OVERSAMPLE_FACTORS).select(KEY, F.col("copy").cast("int"), LABEL)


def page_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Both page tables stacked by column position after each table's first column."""
    names = MEASURES + ["author"]
    stored = pages(spark, folder)
    incoming = read_table(spark, folder, "incoming_pages")
    a = stored.select(F.lit("page_samples").alias("source"), *[F.col(c).alias(n) for c, n in zip(stored.columns[1:], names)])
    b = incoming.select(F.lit("incoming_pages").alias("source"), *[F.col(c).alias(n) for c, n in zip(incoming.columns[1:], names)])
    return sa.union_all([a, b])


def _rebalance_report(rows: DataFrame, rates: dict, seed: int) -> DataFrame:
    spark = rows.sparkSession
    before = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows_before"))
    after = sa.rebalance(rows, LABEL, rates, KEY, seed).groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows_after"))
    rate_rows = spark.createDataFrame([(float(k), float(v)) for k, v in rates.items()], "label_index double, rate double")
    return (
        before.join(after, LABEL, "left")
        .join(rate_rows, LABEL, "left")
        .select(
            LABEL,
            F.coalesce("rate", F.lit(1.0)).alias("rate"),
            "rows_before",
            F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
        )
    )


def page_rebalance(spark: SparkSession, folder: str, seed: int = REBALANCE_SEED, output: str | None = None) -> DataFrame:
    """Rebalance in one pass; the rebalanced rows are written for training."""
    rows = indexed_pages(spark, folder)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    output = output or fresh_dir(spark, "rebalanced_pages")
    sa.rebalance(rows, LABEL, FIXED_RATES, KEY, seed).write.mode("overwrite").parquet(output)
    return _rebalance_report(rows, FIXED_RATES, seed)


def page_rebalance_to_target(spark: SparkSession, folder: str, target: float = 5000, max_factor: float = 10, seed: int = REBALANCE_SEED) -> DataFrame:
    rows = indexed_pages(spark, folder)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    rates = sa.rates_to_target(sa.class_sizes(rows, LABEL), target, max_factor)
    return _rebalance_report(rows, rates, seed)


def page_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    rows = indexed_pages(spark, folder)
    return sa.train_test_split(rows, KEY, (0.8, 0.2), SPLIT_SEED).select(KEY, "side")


def page_shard_export(spark: SparkSession, folder: str, n: int = 4, output: str | None = None) -> DataFrame:
    """Four equally weighted shards, each written as its own CSV folder with a header."""
    from vellum.sources.files import csv_sink_sharded

    rows = indexed_pages(spark, folder)
    sharded = sa.split_batches(rows, KEY, n)
    output = output or fresh_dir(spark, "page_shards")
    csv_sink_sharded(sharded.select(*MEASURES, F.col(LABEL).alias("author_num"), "shard"), output, "shard")
    return sharded.select(KEY, "shard")


def page_csv_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the stored table as CSV with a header and read it back with inferred types."""
    from vellum.sources.files import csv_roundtrip

    path = path or fresh_dir(spark, "page_csv")
    return csv_roundtrip(pages(spark, folder), path)


# --------------------------------------------------------------- model jobs


def author_model_comparison(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Profile, clean, index, split, rebalance the training side, fit three models, report test accuracy.

    The profile tables (shape, schema, missing counts, summaries, correlations,
    class counts) are written under ``report``.
    """
    raw = pages(spark, folder)
    report = report or fresh_dir(spark, "scribe_profile")
    pr.table_shape(raw, "page_samples").write.mode("overwrite").parquet(f"{report}/shape")
    pr.schema_report(raw, "page_samples").write.mode("overwrite").parquet(f"{report}/schema")
    pr.missing_counts(raw).write.mode("overwrite").parquet(f"{report}/missing")
    pr.describe_columns(raw, MEASURES).write.mode("overwrite").parquet(f"{report}/summary")
    pr.correlation_matrix(raw, MEASURES).write.mode("overwrite").parquet(f"{report}/correlation")
    scribe_class_counts(spark, folder).write.mode("overwrite").parquet(f"{report}/class_counts")

    prep = prepare(spark, folder)
    models = fit_three(rebalanced_train(prep))
    test = prep.test().persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    n_test = test.count()
    for name in MODEL_NAMES:
        acc = ev.accuracy(mo.score(models[name], test), LABEL)
        out.append((name, n_test, acc))
    test.unpersist()
    prep.rows.unpersist()
    return spark.createDataFrame(out, "model string, test_rows bigint, accuracy double")


def _single_model_scores(spark: SparkSession, folder: str, which: str) -> DataFrame:
    prep = prepare(spark, folder)
    train = rebalanced_train(prep)
    est = {
        "logistic_regression": mo.logistic_multinomial(LABEL),
        "decision_tree": mo.decision_tree(LABEL, 20),
        "random_forest": mo.random_forest(LABEL, 10, 20),
    }[which]
    model = mo.fit_pipeline(train, MEASURES, est)
    prep.rows.unpersist()
    return _scores(model, prep)


def author_logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _single_model_scores(spark, folder, "logistic_regression")


def author_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _single_model_scores(spark, folder, "decision_tree")


def author_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _single_model_scores(spark, folder, "random_forest")


def forest_model(spark: SparkSession, folder: str):
    prep = prepare(spark, folder)
    model = mo.fit_pipeline(rebalanced_train(prep), MEASURES, mo.random_forest(LABEL, 10, 20))
    return prep, model


def author_forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    prep, model = forest_model(spark, folder)
    prep.rows.unpersist()
    return spark.createDataFrame(mo.feature_importances(model, MEASURES), "feature string, importance double")


def _forest_test_counts(spark: SparkSession, folder: str):
    prep, model = forest_model(spark, folder)
    counts = ev.pair_counts(mo.score(model, prep.test()), LABEL)
    prep.rows.unpersist()
    return prep, counts


def scribe_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    prep, counts = _forest_test_counts(spark, folder)
    rows = ev.confusion_rows(counts, len(prep.labels), prep.labels)
    return spark.createDataFrame(rows, "true_index int, predicted_index int, true_author string, count bigint")


def scribe_weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    prep, counts = _forest_test_counts(spark, folder)
    per_class, weighted = ev.per_class_metrics(counts, len(prep.labels))
    rows = [(c, prep.labels[c], s, p, r, f, weighted) for c, s, p, r, f in per_class]
    return spark.createDataFrame(
        rows, "label_index int, author string, support bigint, precision double, recall double, f1 double, weighted_f1 double"
    )


def _evaluate(models: dict, test: DataFrame, n_labels: int) -> dict:
    out = {}
    for name, model in models.items():
        counts = ev.pair_counts(mo.score(model, test), LABEL)
        total = sum(counts.values())
        correct = sum(v for (t, p), v in counts.items() if t == p)
        out[name] = (total, correct / total if total else None, ev.per_class_metrics(counts, n_labels)[1])
    return out


def author_feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the three models without chosen measures, on one shared split."""
    subsets = {
        "all": MEASURES,
        "no_f6": [c for c in MEASURES if c != "f6"],
        "no_f10": [c for c in MEASURES if c != "f10"],
        "no_f6_f10": [c for c in MEASURES if c not in ("f6", "f10")],
    }
    prep = prepare(spark, folder)
    train = rebalanced_train(prep).persist(StorageLevel.MEMORY_AND_DISK)
    test = prep.test().persist(StorageLevel.MEMORY_AND_DISK)
    results = mo.side_by_side([lambda cols=cols: _evaluate(fit_three(train, cols), test, len(prep.labels)) for cols in subsets.values()])
    out = [(name, model, *res[model]) for name, res in zip(subsets, results) for model in MODEL_NAMES]
    train.unpersist()
    test.unpersist()
    prep.rows.unpersist()
    return spark.createDataFrame(out, "subset string, model string, test_rows bigint, accuracy double, weighted_f1 double")


def _policy_runs(spark: SparkSession, folder: str, policies: dict) -> DataFrame:
    prep = prepare(spark, folder)
    train_side = prep.train().persist(StorageLevel.MEMORY_AND_DISK)
    test = prep.test().persist(StorageLevel.MEMORY_AND_DISK)
    sizes = sa.class_sizes(train_side, LABEL)

    def run(rates: dict) -> tuple[int, dict]:
        train = sa.rebalance(train_side, LABEL, rates, KEY, REBALANCE_SEED).persist(StorageLevel.MEMORY_AND_DISK)
        n_train = train.count()
        res = _evaluate(fit_three(train), test, len(prep.labels))
        train.unpersist()
        return n_train, res

    results = mo.side_by_side([partial(run, rate_fn(sizes)) for rate_fn in policies.values()])
    out = [(policy, model, n_train, *res[model][1:]) for policy, (n_train, res) in zip(policies, results) for model in MODEL_NAMES]
    train_side.unpersist()
    test.unpersist()
    prep.rows.unpersist()
    return spark.createDataFrame(out, "policy string, model string, train_rows bigint, accuracy double, weighted_f1 double")


def author_rebalance_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare no rebalancing, the fixed rates, every class toward 5,000 rows, and growth capped at 10x."""
    policies = {
        "none": lambda sizes: {},
        "fixed": lambda sizes: dict(FIXED_RATES),
        "to_5000": lambda sizes: sa.rates_to_target(sizes, 5000),
        "max_10x": lambda sizes: sa.rates_to_target(sizes, max(sizes.values()), 10),
    }
    return _policy_runs(spark, folder, policies)


def author_custom_balance_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The hand-tuned balancing runs of the scribe experiments, next to the plain policies.

    The experiment log names these policies without formulas; they are read as:
    ``to_3x`` grows each class toward the largest one by at most 3x;
    ``to_3x_rare_5x`` does the same but lets the three rarest indexes (9..11) grow 5x;
    ``sqrt`` moves each class by the square root of its gap to the largest class;
    ``increase_10`` grows every class except the largest tenfold, capped at the largest.
    """

    def capped(sizes, cap_of):
        top = max(sizes.values())
        return {k: min(top / n, cap_of(k)) for k, n in sizes.items() if n}

    policies = {
        "none": lambda sizes: {},
        "fixed": lambda sizes: dict(FIXED_RATES),
        "to_3x": lambda sizes: capped(sizes, lambda k: 3.0),
        "to_3x_rare_5x": lambda sizes: capped(sizes, lambda k: 5.0 if int(k) >= 9 else 3.0),
        "sqrt": lambda sizes: {k: (max(sizes.values()) / n) ** 0.5 for k, n in sizes.items() if n},
        "increase_10": lambda sizes: capped(sizes, lambda k: 10.0),
    }
    return _policy_runs(spark, folder, policies)


def author_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Validation accuracy of each logged setting; the training side is split again 80/20."""
    prep = prepare(spark, folder)
    inner = sa.train_test_split(prep.train().drop("side"), KEY, (0.8, 0.2), 21, ("fit", "validation"), purpose="validation")
    inner = inner.persist(StorageLevel.MEMORY_AND_DISK)
    fit_rows = sa.rebalance(inner.where(F.col("side") == "fit"), LABEL, FIXED_RATES, KEY, REBALANCE_SEED).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    val = inner.where(F.col("side") == "validation")
    settings = [("logistic_regression", f"max_iter={m}", mo.logistic_multinomial(LABEL, max_iter=m)) for m in (100, 500, 1000)]
    settings += [("decision_tree", f"max_depth={d}", mo.decision_tree(LABEL, d)) for d in (5, 10, 20)]
    settings += [
        ("random_forest", f"max_depth={d},subsampling={s}", mo.random_forest(LABEL, 10, d, s)) for d in (10, 20) for s in (0.2, 1.0)
    ]
    results = []
    for model, setting, est in settings:
        fitted = mo.fit_pipeline(fit_rows, MEASURES, est)
        results.append((model, setting, ev.accuracy(mo.score(fitted, val), LABEL)))
    fit_rows.unpersist()
    inner.unpersist()
    prep.rows.unpersist()
    best: dict[str, tuple] = {}
    for model, setting, acc in results:
        if model not in best or (acc or 0) > (best[model][1] or 0):
            best[model] = (setting, acc)
    rows = [(m, s, a, best[m][0] == s) for m, s, a in results]
    return spark.createDataFrame(rows, "model string, setting string, val_accuracy double, best boolean")


HOLDOUT_SEED = 30


def fit_scoring_pipeline(spark: SparkSession, folder: str):
    """The deployable pipeline: raw f1..f10 to the label index, trained on 70% of the pages."""
    prep = prepare(spark, folder, (0.7, 0.3), HOLDOUT_SEED, purpose="holdout")
    model = mo.fit_pipeline(rebalanced_train(prep), MEASURES, mo.random_forest(LABEL, 10, 10))
    return prep, model


def save_scoring_model(model, labels: list[str], model_dir: str) -> None:
    """Save the pipeline and, beside it, the label index used to decode and check labels."""
    from vellum.sources.models import label_index_save, pipeline_save

    pipeline_save(model, f"{model_dir}/pipeline")
    label_index_save(fe.label_indexer_model(labels, "author", LABEL), f"{model_dir}/label_index")


def author_model_training(spark: SparkSession, folder: str, model_dir: str | None = None, shards_dir: str | None = None) -> DataFrame:
    """Train and save the scoring pipeline; write the 30% holdout as four CSV shards.

    Returns each shard's rows and the saved (reloaded) pipeline's accuracy on it.
    """
    from vellum.sources.files import csv_sink_sharded
    from vellum.sources.models import pipeline_load

    model_dir = model_dir or fresh_dir(spark, "scribe_model")
    shards_dir = shards_dir or fresh_dir(spark, "holdout_shards")
    prep, model = fit_scoring_pipeline(spark, folder)
    save_scoring_model(model, prep.labels, model_dir)
    holdout = sa.split_batches(prep.test(), KEY, 4)
    csv_sink_sharded(holdout.select(*MEASURES, F.col(LABEL).alias("author_num"), "shard"), shards_dir, "shard")
    reloaded = pipeline_load(f"{model_dir}/pipeline")
    scored = reloaded.transform(holdout)
    out = scored.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("accuracy")
    )
    result = out.select(F.col("shard").cast("int"), "rows", "accuracy").collect()
    prep.rows.unpersist()
    return spark.createDataFrame(result, "shard int, rows bigint, accuracy double")


def author_model_save_load(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Save the pipeline twice to one path (overwrite), reload it, and compare predictions."""
    from vellum.sources.models import pipeline_load, pipeline_save

    model_dir = model_dir or fresh_dir(spark, "scribe_model")
    prep, model = fit_scoring_pipeline(spark, folder)
    pipeline_save(model, model_dir)
    pipeline_save(model, model_dir)
    reloaded = pipeline_load(model_dir)
    first = model.transform(prep.rows).select(KEY, "side", "prediction")
    # the reloaded copy binds columns by name, so give it the columns in another order
    shuffled = prep.rows.select(KEY, *reversed(MEASURES))
    second = reloaded.transform(shuffled).select(KEY, F.col("prediction").alias("reloaded_prediction"))
    return first.join(second, KEY)


def author_kmeans_clusters(spark: SparkSession, folder: str, k: int = 12, seed: int = 1) -> DataFrame:
    rows = indexed_pages(spark, folder)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    return cluster_rows(rows, MEASURES, k, seed).select(KEY, "cluster")


def cluster_rows(rows: DataFrame, cols: list[str], k: int = 12, seed: int = 1) -> DataFrame:
    """Attach a k-means cluster id, with k = min(k, distinct vectors); 0 when one vector is distinct."""
    distinct = rows.select(*cols).distinct().limit(k).count()
    if distinct <= 1:
        return rows.withColumn("cluster", F.lit(0))
    model = mo.fit_kmeans(rows, cols, min(k, distinct), seed)
    return model.transform(rows).drop("features").withColumn("cluster", F.col("cluster").cast("int"))


# ------------------------------------------------------- similarity graph


def page_knn_full_features(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Exact k nearest other pages over all ten measures (ties to the smaller sample_id)."""
    from vellum.operators.neighbours import knn

    rows = indexed_pages(spark, folder)
    return knn(rows, KEY, MEASURES, k)


def page_knn_approx(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Approximate k nearest pages over all ten measures, from a neighbour graph that improves itself. Distances are exact."""
    return approximate_knn(indexed_pages(spark, folder), KEY, MEASURES, k)


def page_similarity_graph(spark: SparkSession, folder: str, k: int = 2, output: str | None = None) -> DataFrame:
    """Principal-axis coordinates of the cleaned pages, each page linked to its k nearest
    pages in that plane; nodes (with a 0-based index), edges and triplets are exported as CSV."""
    from vellum.functions.order_stats import with_row_index
    from vellum.operators.neighbours import knn
    from vellum.sources.files import csv_sink, csv_sink_indexed

    output = output or fresh_dir(spark, "page_similarity_graph")
    rows = indexed_pages(spark, folder)
    coords = fe.embed_2d(rows, MEASURES).select(KEY, "x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = with_row_index(coords, KEY, "index")
    csv_sink_indexed(nodes.select("index", KEY, "x", "y"), f"{output}/nodes")
    edges = knn(coords, KEY, ["x", "y"], k).select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    csv_sink(edges, f"{output}/edges")
    triplets = (
        edges.join(coords.select(F.col(KEY).alias("src"), F.col("x").alias("src_x"), F.col("y").alias("src_y")), "src")
        .join(coords.select(F.col(KEY).alias("dst"), F.col("x").alias("dst_x"), F.col("y").alias("dst_y")), "dst")
        .select("src", "src_x", "src_y", "dst", "dst_x", "dst_y")
    )
    csv_sink(triplets, f"{output}/triplets")
    return spark.read.parquet(_write_parquet(triplets, f"{output}/triplets_table"))


def _write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their names)
# that state what several of the jobs above return; tests compare both.


_ALL_MEASURES_SQL = " AND ".join(number_sql(c) for c in MEASURES)
_MEASURE_LIST_SQL = ", ".join(MEASURES)

CLEANED_PAGES_SQL = f"""cleaned AS (
  SELECT DISTINCT ON (sample_id) sample_id, {_MEASURE_LIST_SQL}, lower(trim(author)) AS author
  FROM page_samples
  WHERE author IS NOT NULL AND trim(author) <> '' AND f2 < 350 AND {_ALL_MEASURES_SQL}
),
labels AS (
  SELECT author, (row_number() OVER (ORDER BY count(*) DESC, author) - 1)::DOUBLE AS label_index
  FROM cleaned GROUP BY author
),
indexed AS (SELECT c.*, l.label_index FROM cleaned c JOIN labels l USING (author))"""

OUTLIER_FILTER_SQL = "SELECT * FROM page_samples WHERE f2 < 350"

SCRIBE_FILTER_SQL = "SELECT * FROM page_samples WHERE lower(trim(author)) = 'calder'"

LABEL_INDEX_SQL = f"WITH {CLEANED_PAGES_SQL} SELECT sample_id, author, label_index FROM indexed"

FEATURE_VECTORS_SQL = f"""SELECT sample_id, [{_MEASURE_LIST_SQL}] AS features, author
FROM (SELECT DISTINCT ON (sample_id) * FROM page_samples) t WHERE {_ALL_MEASURES_SQL}"""

PREVIEW_SQL = "SELECT * FROM page_samples ORDER BY sample_id LIMIT 20"

MISSING_COUNTS_SQL = " UNION ALL ".join(
    [
        "SELECT 'sample_id' AS column_name, count(*) FILTER (WHERE sample_id IS NULL) AS n_null, NULL::BIGINT AS n_nan FROM page_samples"
    ]
    + [
        f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NULL), count(*) FILTER (WHERE {nan_sql(c)}) FROM page_samples"
        for c in MEASURES
    ]
    + ["SELECT 'author', count(*) FILTER (WHERE author IS NULL), NULL::BIGINT FROM page_samples"]
)

COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
  min({c}) AS min, max({c}) AS max FROM (SELECT {c} FROM page_samples WHERE NOT {nan_sql(c)})"""
    for c in MEASURES
)

FEATURE_CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
FROM (SELECT {a} AS x, {b} AS y FROM page_samples
      WHERE {a} IS NOT NULL AND NOT {nan_sql(a)} AND {b} IS NOT NULL AND NOT {nan_sql(b)})"""
    for a in MEASURES
    for b in MEASURES
)

BOXPLOT_STATS_SQL = " UNION ALL ".join(
    f"""SELECT column_name, n, q1, median, q3, iqr, lower, upper,
  (SELECT count(*) FROM page_samples WHERE NOT {nan_sql(c)} AND {c} < lower) AS n_below,
  (SELECT count(*) FROM page_samples WHERE NOT {nan_sql(c)} AND {c} > upper) AS n_above
FROM (SELECT '{c}' AS column_name, count({c}) AS n, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
        quantile_cont({c}, 0.75) AS q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
      FROM page_samples WHERE NOT {nan_sql(c)})"""
    for c in MEASURES
)

CLASS_COUNTS_SQL = f"""WITH {CLEANED_PAGES_SQL}
SELECT 'raw' AS stage, author, NULL::INTEGER AS label_index, count(*) AS rows FROM page_samples GROUP BY author
UNION ALL
SELECT 'clean', author, label_index::INTEGER, count(*) FROM indexed GROUP BY author, label_index"""

VARIANCE_SELECT_SQL = f"""WITH {CLEANED_PAGES_SQL} """ + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, var_samp({c}) AS variance, coalesce(var_samp({c}) > 0, false) AS kept FROM indexed" for c in MEASURES
)

_REBALANCE_RATE_SQL = (
    "CASE label_index WHEN 0 THEN 0.24 WHEN 1 THEN 0.53 WHEN 2 THEN 1 WHEN 3 THEN 1 WHEN 4 THEN 2 WHEN 5 THEN 2 "
    "WHEN 6 THEN 2 WHEN 7 THEN 3 WHEN 8 THEN 4 WHEN 9 THEN 8 WHEN 10 THEN 17 WHEN 11 THEN 170 ELSE 1 END"
)

UNDERSAMPLE_SQL = f"""WITH {CLEANED_PAGES_SQL}
SELECT sample_id, label_index, {_MEASURE_LIST_SQL} FROM indexed
WHERE label_index NOT IN (0, 1)
   OR {uniform_sql('sample', REBALANCE_SEED, 'sample_id')} < CASE label_index WHEN 0 THEN 0.24 ELSE 0.53 END"""

OVERSAMPLE_SQL = f"""WITH {CLEANED_PAGES_SQL},
f AS (SELECT sample_id, label_index, CASE label_index WHEN 4 THEN 2 WHEN 5 THEN 2 WHEN 6 THEN 2 WHEN 7 THEN 3
        WHEN 8 THEN 4 WHEN 9 THEN 8 WHEN 10 THEN 17 WHEN 11 THEN 170 ELSE 1 END AS k FROM indexed)
SELECT sample_id, unnest(range(k))::INTEGER AS copy, label_index FROM f"""

UNION_ALL_SQL = f"""SELECT 'page_samples' AS source, {_MEASURE_LIST_SQL}, author FROM page_samples
UNION ALL SELECT 'incoming_pages', {_MEASURE_LIST_SQL}, author FROM incoming_pages"""


def _rebalance_report_sql(rate_sql: str, extra_cte: str = "") -> str:
    u = uniform_sql("rebalance", REBALANCE_SEED, "sample_id")
    return f"""WITH {CLEANED_PAGES_SQL}{extra_cte},
r AS (SELECT label_index, ({rate_sql})::DOUBLE AS rate, {u} AS u FROM indexed i),
k AS (SELECT label_index, rate, (floor(rate) + CASE WHEN u < rate - floor(rate) THEN 1 ELSE 0 END) AS k FROM r)
SELECT label_index, any_value(rate) AS rate, count(*) AS rows_before, sum(k)::BIGINT AS rows_after FROM k GROUP BY label_index"""


REBALANCE_SQL = _rebalance_report_sql(_REBALANCE_RATE_SQL)

REBALANCE_TO_TARGET_SQL = _rebalance_report_sql(
    "least(5000.0 / (SELECT count(*) FROM indexed j WHERE j.label_index = i.label_index), 10.0)"
)

TRAIN_TEST_SPLIT_SQL = f"""WITH {CLEANED_PAGES_SQL}
SELECT sample_id, CASE WHEN {uniform_sql('split', SPLIT_SEED, 'sample_id')} < 0.8 THEN 'train' ELSE 'test' END AS side FROM indexed"""

SHARD_EXPORT_SQL = f"""WITH {CLEANED_PAGES_SQL}
SELECT sample_id, floor({uniform_sql('shard', 11, 'sample_id')} * 4)::INTEGER AS shard FROM indexed"""

CSV_ROUNDTRIP_SQL = "SELECT * FROM page_samples"


def _knn_sql(table_cte: str, id_col: str, cols: list[str], k: int = 2) -> str:
    dist = " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in cols)
    return f"""WITH {table_cte},
d AS (SELECT a.{id_col} AS src, b.{id_col} AS dst, sqrt({dist}) AS distance
      FROM pts a JOIN pts b ON a.{id_col} <> b.{id_col})
SELECT src, dst, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY distance, dst) AS rn FROM d) WHERE rn <= {k}"""


KNN_FULL_FEATURES_SQL = _knn_sql(f"{CLEANED_PAGES_SQL}, pts AS (SELECT * FROM indexed)", "sample_id", MEASURES)


def page_neighbour_embedding(spark: SparkSession, folder: str, k: int = 10, rounds: int = 5, pull: float = 0.5) -> DataFrame:
    """Two coordinates per cleaned page that keep near pages near.

    Starts from the principal-axis layout and then, for a few rounds, pulls each
    page part of the way toward the mean position of its k nearest pages in the
    full ten-measure space (found with the approximate neighbour join). Each
    round is one join and one grouped average; positions are rescaled to the
    starting variance so the layout does not shrink. Neighbourhoods of the full
    space are kept better than by the principal axes alone.
    """
    rows = indexed_pages(spark, folder)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    pos = fe.embed_2d(rows, MEASURES).select(KEY, "x", "y")
    spread = pos.agg(F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy")).first()
    edges = approximate_knn(rows, KEY, MEASURES, k).select(F.col("src").alias(KEY), "dst")
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    pos = pos.persist(StorageLevel.MEMORY_AND_DISK)
    from vellum.session import cut_lineage

    for r in range(rounds):
        means = (
            edges.join(pos.select(F.col(KEY).alias("dst"), F.col("x").alias("nx"), F.col("y").alias("ny")), "dst")
            .groupBy(KEY)
            .agg(F.avg("nx").alias("mx"), F.avg("ny").alias("my"))
        )
        moved = pos.join(means, KEY, "left").select(
            KEY,
            (F.col("x") + F.lit(pull) * (F.coalesce("mx", "x") - F.col("x"))).alias("x"),
            (F.col("y") + F.lit(pull) * (F.coalesce("my", "y") - F.col("y"))).alias("y"),
        )
        scale = moved.agg(
            F.avg("x").alias("ax"), F.avg("y").alias("ay"), F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy")
        ).first()
        moved = moved.select(
            KEY,
            ((F.col("x") - F.lit(scale["ax"])) * F.lit((spread["sx"] or 1.0) / (scale["sx"] or 1.0))).alias("x"),
            ((F.col("y") - F.lit(scale["ay"])) * F.lit((spread["sy"] or 1.0) / (scale["sy"] or 1.0))).alias("y"),
        )
        pos = cut_lineage(moved) if (r + 1) % 3 == 0 else moved.persist(StorageLevel.MEMORY_AND_DISK)
    return pos
