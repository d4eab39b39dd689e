"""Selecting the usable vectors of a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: str) -> Column:
    """Whether the vector has components and all of them are finite numbers; false for a null vector."""
    infinite = F.lit(float("inf"))
    good = F.forall(F.col(f"`{vector}`"), lambda c: F.coalesce(~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < infinite), F.lit(False)))
    return F.coalesce((F.size(F.col(f"`{vector}`")) > 0) & good, F.lit(False))


def shape_of(df: DataFrame, vector: str) -> tuple[int, int]:
    """(rows, components) of the vectors; an error if they differ in length, (0, 0) for an empty table."""
    size = F.size(F.col(f"`{vector}`"))
    rows, least, most = df.agg(F.count("*"), F.min(size), F.max(size)).first()
    if least != most:
        raise ValueError(f"vectors in {vector} have from {least} to {most} components; they need one length")
    return rows, most or 0


def matrix_of(column: pa.Array, components: int) -> np.ndarray:
    """The batch's vectors as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, components)
