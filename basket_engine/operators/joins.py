"""Join helpers.

A side is broadcast only after its row count has been checked against a
bound; above the bound the join is left to the planner (sort-merge, with
adaptive skew splitting), so nothing that grows with the data is ever
shipped whole to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or under this many rows are broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    Meant for dimension tables read from files (catalogue, aisles,
    departments), whose count is a cheap job: each partition sends one number.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
