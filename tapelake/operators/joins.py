"""Helpers for joining a large, possibly skewed table to a lookup table of unknown size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.session import materialize

BROADCAST_BYTES = 64 * 2**20


def measure_size_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the rows serialized as JSON, measured rather than estimated."""
    return rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join's lookup side and add a broadcast hint if it fits in `BROADCAST_BYTES`.

    A larger lookup uses a shuffle join. Spark then splits the other side's skewed keys across
    tasks, which it would not do if the lookup came directly from an aggregation.
    """
    materialized = materialize(rows)
    return (
        F.broadcast(materialized)
        if measure_size_bytes(materialized) <= BROADCAST_BYTES
        else materialized
    )
