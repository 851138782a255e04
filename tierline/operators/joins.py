"""Joins against small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most bytes of keys that are shipped whole to every task.
BROADCAST_BYTES = 32_000_000


def small_side(keys: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """``keys`` marked for broadcast if their values take at most ``most`` bytes.

    The size is summed over the keys themselves, so the broadcast never depends
    on an estimate.  Larger sets of keys are left as they are.
    """
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in keys.columns), F.lit(0))
    return F.broadcast(keys) if (keys.agg(F.sum(size)).first()[0] or 0) <= most else keys
