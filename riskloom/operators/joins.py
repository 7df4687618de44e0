"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpoint_dir

# Largest row count of a side that may be broadcast without further thought.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The (already aggregated) side is materialised once as a reliable checkpoint,
    so the size check and the join read the stored rows instead of recomputing
    them from their source.  Beyond the bound the side is returned unmarked and
    the join falls back to a shuffle join, with AQE free to split skewed
    partitions.
    """
    checkpoint_dir(small.sparkSession)
    frozen = small.checkpoint()
    n = frozen.limit(max_rows + 1).count()
    return F.broadcast(frozen) if n <= max_rows else frozen
