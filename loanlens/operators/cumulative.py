"""Exact running totals over a global order, without a single-task window.

Ranking metrics, exact quantiles and seeded ranks all need running sums
along one order across a whole group (a data split, a feature, a class). A
window partitioned only by that group runs in one task per group, which does
not scale. :func:`running_totals` instead

1. cuts the first order column into as many ordered ranges as the session has
   shuffle partitions, at approximate quantiles collected once (only balance
   depends on them, never the result, and every branch of the plan sees the
   same ranges);
2. runs the window within ``(group, range)``, which spreads over many tasks;
3. adds, per range, the totals of all earlier ranges, computed on the tiny
   ``(group, range)`` table and joined back.

The result equals the single-window running sum exactly.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import materialized, run_dir

BUCKET = "_bucket"


def _in_ranges(df: DataFrame, column: str, source: DataFrame) -> DataFrame:
    """``df`` with the number of the range that ``column`` lies in, a binary search among the quantiles of ``source``."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = source.approxQuantile(column, [i / n for i in range(1, n)], 1 / (4 * n)) if n > 1 else []
    inner = sorted({float(c) for c in cuts if c is not None and math.isfinite(c)})
    if not inner:
        return df.withColumn(BUCKET, F.lit(0.0))
    return Bucketizer(splits=[-math.inf, *inner, math.inf], inputCol=column, outputCol=BUCKET, handleInvalid="keep").transform(df)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row table (such as a global aggregate) to
    every row of ``df``.

    The row is computed once as a scalar subquery and its value is inlined
    into the projection, so nothing is joined or shuffled; a table with more
    than one row is an error, and an empty one gives nulls.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("_row")).scalar()
    return df.select("*", packed.alias("_row")).select(
        *[F.col(c) for c in df.columns], *[F.col("_row").getField(c).alias(c) for c in one_row.columns])


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value; the right side's keys are dropped.

    Without keys the right side must be a single row, which is attached to
    every left row (``attach_row``).

    The right side's keys are renamed first, so the join stays unambiguous
    when both sides descend from the same plan.
    """
    if not keys:
        return attach_row(left, right)
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for c in keys:
        part = F.col(c).eqNullSafe(F.col(f"_rk_{c}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_rk_{c}" for c in keys])


def running_totals(df: DataFrame, by: list[str], order: list[str], sums: dict[str, Column],
                   descending: bool = False, cut_from: DataFrame | None = None) -> DataFrame:
    """Append ``<name>_cum`` (inclusive running sum) and ``<name>_total`` per group.

    ``order`` columns must be non-null and numeric in their first entry, and
    together unique within a group when row order matters (ties in the whole
    order key get arbitrary but consistent positions). ``cut_from`` may give
    the raw rows behind an aggregated ``df``: cutting on them needs one scan
    and no shuffle, and the ranges only have to be roughly balanced.
    """
    first = order[0]
    source = cut_from if cut_from is not None else df
    base = _in_ranges(df, first, source.select(first)).withColumns(
        {BUCKET: -F.col(BUCKET) if descending else F.col(BUCKET), **{f"_v_{k}": v for k, v in sums.items()}})
    direction = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    inner = Window.partitionBy(*by, BUCKET).orderBy(*direction).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    detail = base.withColumns({f"_in_{k}": F.sum(f"_v_{k}").over(inner) for k in sums})

    totals = base.groupBy(*by, BUCKET).agg(*[F.sum(f"_v_{k}").alias(f"_bt_{k}") for k in sums])
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by, BUCKET,
        *[F.coalesce(F.sum(f"_bt_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in sums],
        *[F.sum(f"_bt_{k}").over(whole).alias(f"{k}_total") for k in sums])

    joined = join_null_safe(detail, offsets, [*by, BUCKET])
    out_cols = [F.col(c) for c in df.columns]
    out_cols += [(F.col(f"_in_{k}") + F.col(f"_off_{k}")).alias(f"{k}_cum") for k in sums]
    out_cols += [F.col(f"{k}_total") for k in sums]
    return joined.select(*out_cols)


def number_rows(df: DataFrame, by: list[str], order: list[str | Column], work_dir: str | None = None) -> DataFrame:
    """``df`` with ``row_no``, each row's place in its ``by`` group from 0, and ``group_rows``, the rows of the group.

    Rows are sorted into ranges of ``by`` and ``order`` together, so a group of any size spreads over many tasks. The
    sorted rows are written once, because only then do their places stay the same whenever they are read; the
    rest is a sum over one small row per group and range. Nulls come first, and rows
    that are equal in ``order`` get places in no particular order.
    """
    ranges = [*[F.col(c).asc_nulls_first() for c in by], *order]
    ranged = df.repartitionByRange(*ranges).sortWithinPartitions(*ranges).withColumn("_at", F.monotonically_increasing_id())
    placed = materialized(ranged, work_dir or run_dir(df.sparkSession, "numbered"), "rows").withColumn("_range", F.shiftright("_at", 33))
    parts = placed.groupBy(*by, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*by, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(Window.partitionBy(*by)).alias("group_rows"))
    return join_null_safe(placed, parts, [*by, "_range"]).select(
        *df.columns, (F.col("_at") + F.col("_shift")).alias("row_no"), "group_rows")


def score_table(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Positives, negatives and rows per group and distinct score.

    This collapses the input to one row per distinct score before any
    ordering work, so a heavily tied score costs one row, not many.
    """
    y = F.col(label)
    return (df.filter(F.col(score).isNotNull() & y.isNotNull())
            .groupBy(*by, score)
            .agg(F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("pos"),
                 F.sum(F.when(y == 1, 0).otherwise(1)).cast("long").alias("neg")))


def ranked_scores(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Score table with ``tp_cum``/``fp_cum`` (rows scoring at least the score)
    and the group totals ``tp_total`` (P) and ``fp_total`` (N)."""
    table = score_table(df, by, score, label)
    return running_totals(table, by, [score], {"tp": F.col("pos"), "fp": F.col("neg")},
                          descending=True, cut_from=df.filter(F.col(score).isNotNull()))
