"""Shared helpers for operators: size-checked broadcast and key handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that an operator broadcasts without being told to.
BROADCAST_ROW_LIMIT = 1_000_000

# Largest dimension, in bytes of its rows written as JSON, that is broadcast.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after measuring it; larger sides join by shuffle.

    One small action reads at most ``limit + 1`` rows of the dimension and
    sums their size as JSON text, so both the row count and the bytes every
    executor would receive are checked before the hint is given.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    row = df.limit(limit + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).first()
    n, nbytes = row["n"], row["bytes"] or 0
    return F.broadcast(df) if n <= limit and nbytes <= byte_limit else df


def as_list(keys: str | Sequence[str] | None) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)
