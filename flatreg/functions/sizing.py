"""Size checks that guard broadcasts and choose between join strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a derived lookup table is broadcast. The tables checked here
# are aggregates over a bounded domain (places, requests, heavy keys), so the
# count is a cheap job on already-small data.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` unchanged.

    Above the limit the join falls back to a shuffle join chosen by Catalyst
    and AQE. The count stops early: it only asks whether ``limit + 1`` rows
    exist.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
