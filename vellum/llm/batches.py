"""Running a function over the text column of a table in Arrow batches.

Texts differ in length by orders of magnitude, so a batch is bounded by its
bytes, not only by its rows; a worker then holds one such batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with batches of at most about ``BATCH_BYTES``."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(fn, schema)


def texts_of(column: pa.Array) -> list[str]:
    """The batch's texts, a null as the empty text."""
    return [t or "" for t in column.to_pylist()]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_remainder(key: str, parts: int) -> Column:
    """crc32 of the key written as text, modulo ``parts``: a lasting split of rows; null keys give 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts, F.lit(0))
