"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def sized_broadcast(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it really has at most ``max_rows`` rows.

    The rows are counted first (a cheap job over a small table).  Beyond the
    bound the table is returned as it is and the planner picks a shuffled
    join; adaptive execution may still broadcast it once the real size of
    the shuffled data is known.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
