"""Join sides whose size is measured before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``limit`` rows and ``BROADCAST_BYTES``.

    The bytes are those of the rows written as text. A larger table is returned as it is, so the
    join shuffles both sides by key.
    """
    row_bytes = F.octet_length(F.struct(*[F.col(f"`{c}`") for c in table.columns]).cast("string"))
    size = table.limit(limit + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("bytes")).first()
    return F.broadcast(table) if size["rows"] <= limit and (size["bytes"] or 0) <= BROADCAST_BYTES else table
