"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000
# Planner size estimate under which a side is broadcast without counting rows.
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (from file sizes and the
    projected columns); it never runs a job.  None where the session gives no
    access to the plan (for example a Spark Connect client)."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except AttributeError:
        return None
    return int(size if isinstance(size, int) else size.toString())


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven small.

    First the planner's size estimate is checked, which costs nothing; when
    it is too large to decide, the rows are counted, reading at most
    ``max_rows + 1`` of them.  A larger table keeps the ordinary shuffle
    join chosen by the planner.
    """
    estimate = estimated_bytes(df)
    if estimate is not None and estimate <= max_bytes:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
