"""Missing-value tests that keep NULL and NaN apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_number(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN (NULL-safe: never NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isNotNull() & ~F.isnan(c), F.lit(False))


def all_numbers(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_number(c)
    return cond


def clean_label(c: Column | str) -> Column:
    """Label as compared by the jobs: trimmed of blanks and lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def number_sql(c: str) -> str:
    """DuckDB test that ``c`` is neither NULL nor any NaN bit pattern (for reference SQL)."""
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND lower({c}::VARCHAR) NOT LIKE '%nan%')"


def nan_sql(c: str) -> str:
    """DuckDB test that ``c`` holds NaN, whatever its bit pattern (for reference SQL)."""
    return f"(lower({c}::VARCHAR) LIKE '%nan%')"
