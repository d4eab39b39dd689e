"""Saved MLlib pipelines and the label index stored beside them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel


def pipeline_save(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline, replacing any earlier copy at ``path``."""
    model.write().overwrite().save(path)


def pipeline_load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def label_index_save(model: StringIndexerModel, path: str) -> None:
    model.write().overwrite().save(path)


def label_index_load(path: str) -> StringIndexerModel:
    return StringIndexerModel.load(path)
