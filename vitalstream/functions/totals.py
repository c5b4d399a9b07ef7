"""Sums of whole numbers that no single row can break."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(column: str | Column) -> Column:
    """The exact sum of a bigint column, 0 without values; null if it lies beyond 64 bits.

    A plain sum stops the query on overflow, even if later values would bring
    the total back into range.
    """
    value = F.col(column) if isinstance(column, str) else column
    return whole(F.sum(value.cast("decimal(19,0)")))


def whole(total: Column) -> Column:
    """A decimal sum as bigint: 0 if there is none, null beyond 64 bits."""
    return F.coalesce(total, F.lit(0).cast("decimal(19,0)")).try_cast("bigint")
