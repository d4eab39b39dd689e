"""Classifiers and clustering on MLlib, plus scoring helpers.

Each ``fit_*`` takes a DataFrame with the raw feature columns and returns a fitted
``PipelineModel`` (assembler + estimator), so scoring only needs raw columns and
binds them by name. Every estimator receives a seed.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 1
KMEANS_ROWS = 200_000
FITS_AT_ONCE = 4


def _pipeline(cols: list[str], estimator) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="error"), estimator])


def logistic_multinomial(label: str, max_iter: int = 1000, reg_param: float = 0.0, elastic_net: float = 0.8, weight: str | None = None, family: str = "multinomial"):
    est = LogisticRegression(
        featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net, family=family
    )
    if weight:
        est.setWeightCol(weight)
    return est


def decision_tree(label: str, max_depth: int = 20, max_bins: int = 32):
    return DecisionTreeClassifier(featuresCol="features", labelCol=label, maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=SEED)


def random_forest(label: str, num_trees: int = 10, max_depth: int = 20, subsampling: float = 1.0, max_bins: int = 32):
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        subsamplingRate=subsampling,
        seed=SEED,
    )


def naive_bayes(label: str, smoothing: float = 1.0):
    return NaiveBayes(featuresCol="features", labelCol=label, smoothing=smoothing, modelType="multinomial")


def gbt(label: str, max_iter: int = 10, max_depth: int = 5, step: float = 0.1):
    return GBTClassifier(featuresCol="features", labelCol=label, maxIter=max_iter, maxDepth=max_depth, stepSize=step, seed=SEED)


def fit_pipeline(train: DataFrame, cols: list[str], estimator) -> PipelineModel:
    """Fit assembler and estimator as one unit that accepts raw columns."""
    return _pipeline(cols, estimator).fit(train)


def side_by_side(runs: list[Callable], at_once: int | None = None) -> list:
    """The results of ``runs``, a few of which run at a time.

    A fit is a long row of short jobs that leave most of a cluster idle; those of other fits fill the gaps.
    """
    with ThreadPool(min(at_once or FITS_AT_ONCE, len(runs))) as pool:
        return pool.map(lambda run: run(), [inheritable_thread_target(run) for run in runs], chunksize=1)


def score(model: PipelineModel, df: DataFrame, prob_of: str = "predicted") -> DataFrame:
    """Append ``predicted_index`` (int) and ``probability`` of that index (or of class 1)."""
    out = model.transform(df)
    probs = vector_to_array("probability")
    idx = F.col("prediction").cast("int")
    p = probs[idx] if prob_of == "predicted" else probs[1]
    return out.withColumn("predicted_index", idx).withColumn("probability", p).drop("features", "rawPrediction")


def feature_importances(model: PipelineModel, cols: list[str]) -> list[tuple[str, float]]:
    """Impurity-based importances of the last stage, normalised to sum to 1."""
    imp = model.stages[-1].featureImportances.toArray()
    total = float(sum(imp))
    return [(c, float(imp[i]) / total if total > 0 else 0.0) for i, c in enumerate(cols)]


def fit_kmeans(df: DataFrame, cols: list[str], k: int = 12, seed: int = 1, max_iter: int = 300) -> PipelineModel:
    """k-means with squared Euclidean distance, run until no centre moves.

    The start and the sums depend on how rows are dealt out, so they are dealt by
    their values, into as many partitions as their number asks for.
    """
    est = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter, tol=0.0)
    parts = 1 + df.count() // KMEANS_ROWS
    model = _pipeline(cols, est).fit(df.select(*cols).repartition(parts, *cols).sortWithinPartitions(*cols))
    if model.stages[-1].summary.numIter >= max_iter:
        raise RuntimeError(f"k-means still moved after {max_iter} rounds")
    return model
