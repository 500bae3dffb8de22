"""Trailing features: an aggregate over the last rows of an entity's history.

:func:`history` orders the rows of each entity, and :func:`trailing` turns any aggregate function of
Spark into a column over the last few of them::

    months = history("card_id", "statement_date", "statement_id")
    statements.withColumn("util_3m_avg", trailing(F.avg, "utilization", 3, months))

Rows count, not calendar months, so a missing month is skipped. Columns over the same history share one shuffle and
one sort. An entity is one card or loan, so no task holds more than some months per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from loanlens.functions.columns import finite


def history(entity: str, *order: str) -> WindowSpec:
    """The rows of each ``entity`` by the columns of ``order``, nulls last."""
    return Window.partitionBy(entity).orderBy(*(F.col(c).asc_nulls_last() for c in order))


def trailing(aggregate: Callable[[Column], Column], value: str | Column, rows: int, past: WindowSpec, needed: int | None = None) -> Column:
    """``aggregate`` of ``value`` over the current row and those before it, ``rows`` in all.

    Null, NaN and infinite values are left out. Where fewer than ``needed`` values remain (all ``rows``, unless given),
    the result is null.
    """
    needed = rows if needed is None else needed
    if not 1 <= needed <= rows:
        raise ValueError(f"{needed} values needed of {rows} rows")
    frame, x = past.rowsBetween(1 - rows, Window.currentRow), finite(value)
    return F.when(F.count(x).over(frame) >= needed, aggregate(x).over(frame)).cast("double")


def reached(value: str | Column, level: float) -> Column:
    """1.0 where ``value`` is at ``level`` or above, else 0.0; null where it is missing. Its trailing maximum tells whether any row was."""
    return (finite(value) >= F.lit(float(level))).cast("double")


def rose(value: str, past: WindowSpec) -> Column:
    """1 where ``value`` is above that of the row before, else 0, as on an entity's first row."""
    return F.when(F.col(value) > F.lag(value).over(past), 1).otherwise(0)
