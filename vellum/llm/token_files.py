"""Token counts of documents in flat token files that have no index.

Such a file is nothing but token ids of a fixed width, with a separator id
after each document. It is read in blocks, wherever they fall; each block finds
its separators. A prefix scan over the blocks of a file then says how many
documents ended before a block and where the last one did, which completes the
documents that lie across blocks.

An empty file has no documents. Two separators in a row enclose an empty one.
Tokens after the last separator form a last document, marked as not closed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.session import cut_lineage

BLOCK_TOKENS = 1 << 21


def token_counts(spark: SparkSession, folder: str, separator: int, kind: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, document, start, n_tokens, closed) for each document of the files in ``folder``.

    ``kind`` is the ids' NumPy type; ``document`` counts from 0 in each file, and
    ``start`` is the token at which it begins. The separator isn't counted.
    """
    width = np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    step = width * block_tokens
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(step).cast("long"))).alias("at"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, at in zip(*(c.to_pylist() for c in batch.columns)):
                if length % width:
                    raise ValueError(f"{path} has {length} bytes, which isn't a whole number of ids")
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                with store.open_input_file(name) as source:
                    ids = np.frombuffer(source.read_at(min(step, length - at), at), kind)
                ends = np.flatnonzero(ids == separator) + at // width
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([length // width]), pa.array([at // width]), pa.array([ends], pa.list_(pa.int64()))], ["path", "tokens", "at", "ends"])

    found = cut_lineage(blocks.repartition("path", "at").mapInArrow(search, "path string, tokens bigint, at bigint, ends array<bigint>"))
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    light = found.select("path", "tokens", "at", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    carried = light.select(
        "path",
        "at",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ended"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open_from"),
    )
    ended = found.join(carried, ["path", "at"]).select("path", "ended", "open_from", "ends", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("open_from")).otherwise(F.get("ends", F.col("k") - 1) + 1)
    closed = ended.select("path", (F.col("ended") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), F.lit(True).alias("closed"))
    tail = light.groupBy("path").agg(F.sum("n").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"), F.max("tokens").alias("tokens"))
    rest = tail.where("start < tokens").select("path", "document", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.union(rest).select(F.element_at(F.split("path", "/"), -1).alias("file"), "document", "start", "n_tokens", "closed")
