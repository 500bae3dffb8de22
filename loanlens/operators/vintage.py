"""Portfolio delinquency views: DPD roll rates and vintage default curves.

Both start from a monthly panel (one row per entity and month-end) and end
in a table whose size depends only on the number of buckets, groups and
months, never on the number of accounts. The per-entity work is a window or
an aggregate keyed by the entity, so a large account with many cards spreads
over many tasks; everything after that is a partial aggregate of a few
hundred groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.cumulative import attach_row


def _consecutive_months(prev: Column, cur: Column) -> Column:
    return F.add_months(F.trunc(prev, "month"), 1) == F.trunc(cur, "month")


def roll_rates(panel: DataFrame, *, entity: str, date_col: str, bucket_col: str,
               group_cols: list[str], tie_break: list[str] | None = None) -> DataFrame:
    """Month-to-month transition counts and shares between delinquency buckets.

    A transition pairs an entity's row with its previous row when that row
    is exactly one calendar month earlier; a gap in the history starts a new
    chain instead of pretending the two months are adjacent. Groups are taken
    from the later month. Output: ``group_cols``, ``from_bucket``,
    ``to_bucket``, ``n`` (transitions), ``n_from`` (transitions leaving
    ``from_bucket`` in the group) and ``share = n / n_from``; each
    ``(group, from_bucket)`` row set sums to one.
    """
    order = [F.col(date_col)] + [F.col(c) for c in (tie_break or [])]
    w = Window.partitionBy(entity).orderBy(*order)
    pairs = panel.select(
        *group_cols, F.col(bucket_col).alias("to_bucket"),
        F.lag(bucket_col).over(w).alias("from_bucket"),
        _consecutive_months(F.lag(date_col).over(w), F.col(date_col)).alias("_adjacent"))
    counts = (pairs.filter(F.col("_adjacent") & F.col("from_bucket").isNotNull() & F.col("to_bucket").isNotNull())
              .groupBy(*group_cols, "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("n")))
    per_from = Window.partitionBy(*group_cols, "from_bucket")
    return counts.withColumn("n_from", F.sum("n").over(per_from)).withColumn(
        "share", F.col("n") / F.col("n_from")).select(
        *group_cols, "from_bucket", "to_bucket", "n", "n_from", "share")


def vintage_curves(panel: DataFrame, *, entity: str, date_col: str, defaulted: Column) -> DataFrame:
    """Cumulative default rate by origination month and months on book.

    An entity's vintage is the month of its first row and it defaults at the
    first month where ``defaulted`` holds. For each vintage the curve runs
    from month 0 to the panel's last month, so a vintage's later points use
    the same denominator (every entity of the vintage) as its early ones.
    Entities already present in the panel's first month may have started
    earlier, so that vintage is flagged ``left_censored`` (its months on book
    count from the panel's start). Output: ``vintage_month``,
    ``left_censored``, ``months_on_book``, ``n_loans``, ``new_defaults``,
    ``cum_defaults`` and ``cum_default_rate``.
    """
    per_entity = panel.groupBy(entity).agg(
        F.trunc(F.min(date_col), "month").alias("vintage_month"),
        F.trunc(F.max(date_col), "month").alias("_last_month"),
        F.trunc(F.min(F.when(defaulted, F.col(date_col))), "month").alias("_default_month"))
    mob = F.months_between(F.col("_default_month"), F.col("vintage_month")).cast("int")
    # one row per vintage; the panel's first and last months come from this small table
    whole = Window.partitionBy()
    sizes = per_entity.groupBy("vintage_month").agg(
        F.count(F.lit(1)).alias("n_loans"), F.max("_last_month").alias("_last_month")).withColumns({
            "_last_month": F.max("_last_month").over(whole),
            "left_censored": F.col("vintage_month") == F.min("vintage_month").over(whole)})
    defaults = (per_entity.filter(F.col("_default_month").isNotNull())
                .groupBy("vintage_month", mob.alias("months_on_book"))
                .agg(F.count(F.lit(1)).alias("new_defaults")))
    grid = sizes.select(
        "vintage_month", "left_censored", "n_loans",
        F.explode(F.sequence(F.lit(0), F.months_between("_last_month", "vintage_month").cast("int")))
        .alias("months_on_book"))
    curve = grid.join(defaults, ["vintage_month", "months_on_book"], "left").fillna(0, ["new_defaults"])
    w = Window.partitionBy("vintage_month").orderBy("months_on_book").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return curve.withColumn("cum_defaults", F.sum("new_defaults").over(w)).select(
        "vintage_month", "left_censored", "months_on_book", "n_loans", "new_defaults", "cum_defaults",
        (F.col("cum_defaults") / F.col("n_loans")).alias("cum_default_rate"))


def delinquency_target(months: DataFrame, *, entity: str, date_col: str, dpd_col: str, dpd: int = 90, window: int = 12) -> DataFrame:
    """Per entity: did it reach ``dpd`` days past due within its first ``window`` months on book?

    Months are calendar months from the entity's first record on, with or without records. ``bad_flag`` is null where that
    cannot be known: the first record lies in the table's first month (``left_censored``, the loan may be older), or
    the table ends before the window does and nothing bad was seen yet.
    """
    month = F.year(date_col) * 12 + F.month(date_col)
    panel = months.select(entity, month.alias("_m"), F.col(dpd_col).alias("_d")).filter(F.col("_m").isNotNull())
    first = F.min("_m").over(Window.partitionBy(entity))
    number = F.col("_m") - F.col("_first") + 1
    per = panel.withColumn("_first", first).groupBy(entity).agg(
        F.first("_first").alias("_first"), F.max(F.when(number <= window, F.col("_d"))).alias("_worst"),
        F.min(F.when(F.col("_d") >= dpd, number)).alias("_hit"))
    out = attach_row(per, panel.agg(F.min("_m").alias("_from"), F.max("_m").alias("_to")))
    censored = F.col("_first") == F.col("_from")
    bad = (F.when(censored, F.lit(None)).when(F.col("_hit") <= window, 1)
           .when(F.col("_to") - F.col("_first") + 1 >= window, 0))
    year = F.floor((F.col("_first") - 1) / 12).cast("int")
    return out.select(entity, F.make_date(year, F.col("_first") - year * 12, F.lit(1)).alias("first_month"),
                      F.when(censored, 1).otherwise(0).alias("left_censored"), F.col("_worst").alias(f"worst_dpd_{window}m"),
                      F.col("_hit").alias(f"first_{dpd}_month"), bad.cast("int").alias("bad_flag"))
