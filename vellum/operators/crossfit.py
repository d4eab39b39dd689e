"""Scoring every row with a model that never saw it.

Rows are dealt into folds by their feature values, so that rows with equal
features share a fold and none is scored by a model that learned from its twin.
Each fold is scored by a model fitted on all the others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.draws import uniform


def with_fold(df: DataFrame, cols: list[str], folds: int, seed: int) -> DataFrame:
    """Add ``fold``, from 0, drawn from the values of ``cols``; 0.0 and -0.0 are one value."""
    same_zero = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in cols]
    return df.withColumn("fold", F.floor(uniform("fold", seed, *same_zero) * folds).cast("int"))


def cross_fitted_scores(rows: DataFrame, label: str, folds: int, fit: Callable[[DataFrame], PipelineModel]) -> DataFrame:
    """Add what the model fitted on the other folds says of each row.

    ``predicted_index`` is its class, ``predicted_probability`` and
    ``label_probability`` are the chances of that class and of the row's own label
    (0 for a label that the other folds lack). If the others hold a single class, it
    is certain; if they are empty, nothing is predicted and both chances are 0.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    classes = {f: set() for f in range(folds)}
    for fold, index in rows.select("fold", label).distinct().collect():
        classes[fold].add(int(index))
    scored = []
    for fold in range(folds):
        held, others = rows.where(F.col("fold") == fold), set().union(*(c for f, c in classes.items() if f != fold))
        if len(others) > 1:
            held = fit(rows.where(F.col("fold") != fold)).transform(held)
            predicted, chances = F.col("prediction").cast("int"), vector_to_array("probability")
        else:
            only = others.pop() if others else None
            predicted, chances = F.lit(only).cast("int"), F.array_repeat(F.lit(0.0), only or 0)
            chances = chances if only is None else F.array_append(chances, F.lit(1.0))
        chance_of = lambda index: F.coalesce(F.get(chances, index), F.lit(0.0))
        scored.append(held.select(*rows.columns, predicted.alias("predicted_index"), chance_of(predicted).alias("predicted_probability"), chance_of(F.col(label).cast("int")).alias("label_probability")))
    return reduce(DataFrame.union, scored)
