"""Repeatable uniform draws.

A draw is a pure function of ``purpose:seed:key``: the first 32 bits of the MD5
digest of that string, divided by 2**32. It does not depend on partitioning,
task order or retries, so a lost executor recomputes the same value, copies of
one key land on the same side of a split, and the same draw can be written in
plain SQL by any engine that has ``md5``. Different purposes (sampling,
splitting, sharding) give nearly independent draws for the same key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(purpose: str, seed: int, *keys) -> Column:
    """Uniform number in [0, 1) drawn from ``purpose:seed:key1[:key2...]``."""
    parts = [F.lit(f"{purpose}:{seed}")]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    text = F.concat(*parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def uniform_sql(purpose: str, seed: int, key_sql: str) -> str:
    """The same draw as DuckDB SQL, for reference queries in tests."""
    return (
        f"(('0x' || substr(md5('{purpose}:{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
        f" / {TWO_POW_32})"
    )
