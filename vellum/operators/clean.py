"""Projections, filters and type fixes applied before any statistics or fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions.missing import clean_label, is_number


def filter_outliers(df: DataFrame, col: str, upper: float) -> DataFrame:
    """Keep rows whose ``col`` is a number strictly below ``upper``; NULL and NaN rows go."""
    return df.where(is_number(col) & (F.col(col) < F.lit(upper)))


def filter_class(df: DataFrame, label: str, value: str) -> DataFrame:
    """Rows whose label, trimmed and lower-cased, equals ``value`` trimmed and lower-cased."""
    return df.where(clean_label(label) == F.lit(value.strip().lower()))


def sentinel_to_missing(df: DataFrame, cols: list[str], sentinel: float = 0, missing: str = "null") -> DataFrame:
    """Widen ``cols`` to double and turn the sentinel into NULL (or NaN when asked)."""
    fill = F.lit(None).cast("double") if missing == "null" else F.lit(float("nan"))
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(sentinel), fill).otherwise(F.col(c).cast("double")) for c in cols}
    )


def truncate_to_int(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Cast toward zero to INT; NaN, NULL and out-of-range values give NULL, never an error."""
    return df.withColumns(
        {out: F.when(is_number(src), F.col(src).try_cast("int")) for src, out in cols.items()}
    )
