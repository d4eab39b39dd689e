"""Versions of a model, of which one is in use.

A version is a folder with the fitted pipeline, its label index and the rows it
learned from. It is written in full before anything refers to it. Which version
is in use is said by a list of switches, to which one record is added at a time;
Spark makes a record visible as a whole, so a reader gets the old version or the
new one, and a job that fails in between leaves the old one in use. No version
is ever changed or removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.features import label_indexer_model
from vellum.sources.models import label_index_load, label_index_save, pipeline_load, pipeline_save

SWITCHES = "number bigint, version string, switched_at timestamp"


class ModelStore:
    """A folder of model versions that all executors and later jobs share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def folder(self, version: str) -> str:
        """Where a version's ``pipeline``, ``label_index`` and ``training`` rows lie."""
        return f"{self.root}/versions/{version}"

    def add(self, model: PipelineModel, labels: list[str], training: DataFrame) -> str:
        """Store a new version without using it yet; returns its name."""
        version = uuid.uuid4().hex
        training.write.parquet(f"{self.folder(version)}/training")
        label_index_save(label_indexer_model(labels, "author", "label_index"), f"{self.folder(version)}/label_index")
        pipeline_save(model, f"{self.folder(version)}/pipeline")
        return version

    def switches(self) -> DataFrame:
        """Every switch so far, numbered from 0."""
        try:
            return self.spark.read.schema(SWITCHES).json(f"{self.root}/switches")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SWITCHES)

    def use(self, version: str) -> None:
        """Make a stored version the current one."""
        number = self.switches().agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
        record = self.spark.range(1).select(F.lit(number).alias("number"), F.lit(version).alias("version"), F.current_timestamp().alias("switched_at"))
        record.coalesce(1).write.mode("append").json(f"{self.root}/switches")

    def current(self) -> str:
        """The version in use."""
        last = self.switches().orderBy(F.desc("number"), "version").first()
        if last is None:
            raise LookupError(f"no model is in use in {self.root}")
        return last["version"]

    def model(self, version: str) -> PipelineModel:
        return pipeline_load(f"{self.folder(version)}/pipeline")

    def labels(self, version: str) -> list[str]:
        return list(label_index_load(f"{self.folder(version)}/label_index").labels)

    def training(self, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder(version)}/training")
