"""Joins against dimension-sized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a lookup table whose size is fixed by construction
# (a literal seed list), which is always broadcast.
BOUNDED_ROWS_LIMIT = 100_000


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                bounded_rows: int | None = None) -> DataFrame:
    """Join ``fact`` to a lookup table ``dim``.

    A literal seed table, whose row count ``bounded_rows`` is fixed by
    construction, is broadcast. All other joins are left to the planner, which
    broadcasts a side only if its size is known to be small and otherwise
    shuffles both.
    """
    if bounded_rows is not None and bounded_rows <= BOUNDED_ROWS_LIMIT:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
