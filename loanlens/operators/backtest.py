"""Monthly forecast back-tests of a default score against observed outcomes.

A back-test groups scored loans by written month and compares the mean
predicted probability with the observed bad rate. Errors here are predicted
minus actual. Every report is a single ``groupBy`` with conditional
aggregates, followed by column arithmetic; KPIs aggregate the monthly table
again, so months weigh equally.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import finite, month_start, pct_text, wmean
from loanlens.operators.cumulative import join_null_safe

SPLIT_SENTINEL = "\u0000null"


def eval_frame(df: DataFrame, split: str | Column, y: str, p: str, month: str,
               id_col: str | None = None) -> DataFrame:
    """Standard evaluation frame: id, split, month start, label and score.

    Labels and scores that are not finite numbers become null; nothing is dropped.
    """
    s = F.lit(split) if isinstance(split, str) and split not in df.columns else (
        F.col(split) if isinstance(split, str) else split)
    cols = ([F.col(id_col)] if id_col else []) + [
        s.alias("dataset_split"), month_start(month).alias("month"),
        finite(y).cast("int").alias("y"), finite(p).alias("p")]
    return df.select(*cols)


def stack_splits(parts: dict[str, DataFrame], label: str, unlabelled: tuple[str, ...] = ("immature",)) -> DataFrame:
    """Tagged UNION ALL by name; unlabelled parts get a null label column."""
    out = None
    for name, part in parts.items():
        if name in unlabelled and label in part.columns:
            part = part.drop(label)
        part = part.withColumn("dataset_split", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def monthly_rates(df: DataFrame, by: list[str], y: str, p: str) -> DataFrame:
    """Per group: ``n``, ``n_labeled``, mean score of all rows, mean label of labelled rows."""
    yv, pv = F.col(y).cast("double"), F.col(p).cast("double")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(yv).alias("n_labeled"),
        F.avg(pv).alias("pred_rate"),
        F.avg(yv).alias("actual_rate"))


def actual_vs_predicted(df: DataFrame, month: str, y: str, p: str, pct: float = 0.10) -> DataFrame:
    """Monthly rates over all rows with a relative tolerance band around the actual rate."""
    m = monthly_rates(df, [month], y, p)
    a = F.col("actual_rate")
    lower, upper = a * F.lit(1 - pct), a * F.lit(1 + pct)
    inside = (F.col("pred_rate") >= lower) & (F.col("pred_rate") <= upper)
    return m.select(
        month, "n", "pred_rate", "actual_rate", (F.lit(pct) * a).alias("err_10pct_of_actual"),
        lower.alias("band_lower"), upper.alias("band_upper"),
        F.when(a.isNotNull(), F.when(inside, 1).otherwise(0)).alias("in_band"))


def tolerance_band(df: DataFrame, month: str, y: str, p: str, pct: float = 0.10) -> DataFrame:
    """Months with outcomes: band ``actual * (1 +- pct)`` and whether the forecast is inside."""
    m = monthly_rates(df, [month], y, p).filter(F.col("n_labeled") > 0)
    a = F.col("actual_rate")
    half = F.lit(pct) * a
    return m.select(month, "actual_rate", "pred_rate", half.alias("half_width"),
                    (a - half).alias("lower"), (a + half).alias("upper"),
                    ((F.col("pred_rate") >= a - half) & (F.col("pred_rate") <= a + half)).alias("inside"))


def monthly_backtest(df: DataFrame, month: str, y: str, p: str, split: str | None = None) -> DataFrame:
    """Per month: counts, predicted rate over all rows, actual rate over labelled
    rows, errors and (with ``split``) the most frequent split, ties alphabetical.

    With a split column, one scan feeds a partial aggregate per (month, split)
    (a few rows per month), from which both the rates and the dominant split
    are read.
    """
    yv, pv = F.col(y).cast("double"), F.col(p).cast("double")
    keys = [month] if split is None else [month, F.coalesce(F.col(split), F.lit(SPLIT_SENTINEL)).alias("_v")]
    parts = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_c"), F.count(yv).alias("_ny"), F.sum(yv).alias("_sy"),
        F.count(pv).alias("_np"), F.sum(pv).alias("_sp"))
    m = parts.groupBy(month).agg(
        F.sum("_c").alias("n"), F.sum("_ny").alias("n_labeled"),
        F.try_divide(F.sum("_sp"), F.sum("_np")).alias("pred_rate"),
        F.try_divide(F.sum("_sy"), F.sum("_ny")).alias("actual_rate"))
    err = F.col("pred_rate") - F.col("actual_rate")
    out = m.select(month, F.col("n").cast("long").alias("n"), F.col("n_labeled").cast("long").alias("n_labeled"),
                   F.col("pred_rate").alias("pred_bad_rate"),
                   F.col("actual_rate").alias("actual_bad_rate"),
                   err.alias("error"), F.abs(err).alias("abs_error"), (err * err).alias("sq_error"))
    if split is None:
        return out
    w = Window.partitionBy(month).orderBy(F.col("_c").desc(), F.col("_v").asc())
    best = parts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        month, F.when(F.col("_v") != SPLIT_SENTINEL, F.col("_v")).alias("dominant_split"))
    return out.join(best, month, "left")


def dominant_value(df: DataFrame, by: list[str], column: str, out_col: str) -> DataFrame:
    """Most frequent value of ``column`` per group, ties to the smallest; null counts as a value.

    Counting ``(group, value)`` pairs first keeps the work a partial aggregate;
    the pick is a ``row_number`` over that small pair table.
    """
    v = F.coalesce(F.col(column), F.lit(SPLIT_SENTINEL))
    pairs = df.select(*by, v.alias("_v")).groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy(F.col("_c").desc(), F.col("_v").asc())
    best = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return best.select(*by, F.when(F.col("_v") != SPLIT_SENTINEL, F.col("_v")).alias(out_col))


def weighted_backtest(df: DataFrame, month: str, y: str, p: str, w: str) -> DataFrame:
    """Per month: rows and exposure-weighted predicted and actual rates."""
    m = df.groupBy(month).agg(F.count(F.lit(1)).alias("n"),
                              wmean(p, w).alias("pred_bad_rate"), wmean(y, w).alias("actual_bad_rate"))
    err = F.col("pred_bad_rate") - F.col("actual_bad_rate")
    return m.select(month, "n", "pred_bad_rate", "actual_bad_rate", err.alias("error"),
                    F.abs(err).alias("abs_error"))


def wilson_z(alpha: float = 0.05) -> float:
    """Two-sided normal quantile for a ``1 - alpha`` interval (1.959963984540054 at 0.05)."""
    return NormalDist().inv_cdf(1 - alpha / 2)


def wilson_columns(n: Column, a: Column, pred: Column, z: float) -> dict[str, Column]:
    """Wilson interval on rate ``a`` of ``n`` rows, coverage of ``pred`` and the error z-score."""
    nd = n.cast("double")
    k = F.bround(nd * a, 0)
    r = k / nd
    z2 = F.lit(z * z)
    d = F.lit(1.0) + z2 / nd
    centre = (r + z2 / (F.lit(2.0) * nd)) / d
    half = F.lit(z) * F.sqrt((r * (F.lit(1.0) - r) + z2 / (F.lit(4.0) * nd)) / nd) / d
    lower = F.when(a.isNotNull(), F.greatest(F.lit(0.0), centre - half))
    upper = F.when(a.isNotNull(), F.least(F.lit(1.0), centre + half))
    se = F.sqrt(a * (F.lit(1.0) - a) / nd)
    error = pred - a
    return {
        "actual_ci_lower": lower,
        "actual_ci_upper": upper,
        "actual_ci_width": upper - lower,
        "pred_in_actual_ci": F.when((pred >= lower) & (pred <= upper), 1).otherwise(0),
        "binom_se": se,
        "error_z": F.when(se > 0, error / se),
    }


def backtest_ci(df: DataFrame, month: str, y: str, p: str, alpha: float = 0.05) -> DataFrame:
    """Per month on labelled rows (all rows when none is labelled): rates, errors,
    the Wilson interval of the actual rate and the error's z-score."""
    yv, pv = F.col(y).cast("double"), F.col(p).cast("double")
    lab = yv.isNotNull()
    m = df.groupBy(month).agg(
        F.count(F.lit(1)).alias("_n_all"), F.count(yv).alias("_n_lab"),
        F.avg(pv).alias("_p_all"), F.avg(F.when(lab, pv)).alias("_p_lab"), F.avg(yv).alias("_a"))
    any_lab = F.col("_n_lab") > 0
    n = F.when(any_lab, F.col("_n_lab")).otherwise(F.col("_n_all")).cast("long")
    pred = F.when(any_lab, F.col("_p_lab")).otherwise(F.col("_p_all"))
    m = m.select(month, n.alias("n"), pred.alias("pred_bad_rate"), F.col("_a").alias("actual_bad_rate"))
    err = F.col("pred_bad_rate") - F.col("actual_bad_rate")
    m = m.withColumns({"error": err, "abs_error": F.abs(err)})
    return m.withColumns(wilson_columns(F.col("n"), F.col("actual_bad_rate"), F.col("pred_bad_rate"),
                                        wilson_z(alpha)))


def error_kpis(monthly: DataFrame, actual: str, pred: str, months_col: Column | None = None) -> DataFrame:
    """MAE, RMSE, bias and month count over months with both rates (one row)."""
    both = F.col(actual).isNotNull() & F.col(pred).isNotNull()
    e = F.when(both, F.col(pred) - F.col(actual))
    n_months = months_col if months_col is not None else F.count(e)
    return monthly.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
                       F.avg(e).alias("bias"), n_months.cast("long").alias("n_months"))


def grouped_weighted_backtest(df: DataFrame, dimensions: dict[str, Column], month: str, y: str, p: str, w: str,
                              alpha: float = 0.05) -> DataFrame:
    """``weighted_backtest`` with the Wilson interval of the actual rate, for every value of every dimension.

    One pass of grouping sets serves all of them: ``dimension``, ``value`` (null
    is a value), ``month``, and the rows of all groups together as dimension ``all``.
    """
    names = list(dimensions)
    keyed = df.select(month, y, p, w, *[c.alias(f"_d{i}") for i, c in enumerate(dimensions.values())])
    keys = [F.col(f"_d{i}") for i in range(len(names))]
    sets = [[F.col(month), k] for k in keys] + [[F.col(month)]]
    m = keyed.groupingSets(sets, F.col(month), *keys).agg(
        *[F.grouping(k).alias(f"_out{i}") for i, k in enumerate(keys)],
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(finite(w)), F.lit(0.0)).alias("exposure"),
        wmean(p, w).alias("pred_bad_rate"), wmean(y, w).alias("actual_bad_rate"))
    dimension = F.coalesce(*[F.when(F.col(f"_out{i}") == 0, name) for i, name in enumerate(names)], F.lit("all"))
    out = m.select(dimension.alias("dimension"), F.coalesce(*keys).alias("value"), month, "n", "exposure", "pred_bad_rate", "actual_bad_rate",
                   (F.col("pred_bad_rate") - F.col("actual_bad_rate")).alias("error"))
    ci = wilson_columns(F.col("n"), F.col("actual_bad_rate"), F.col("pred_bad_rate"), wilson_z(alpha))
    return out.withColumns({c: ci[c] for c in ("actual_ci_lower", "actual_ci_upper", "pred_in_actual_ci")})


def pocket_kpis(monthly: DataFrame) -> DataFrame:
    """Forecast KPIs and interval coverage per ``dimension`` and ``value``, over months with both rates."""
    e = F.col("error")
    return monthly.groupBy("dimension", "value").agg(
        F.sum("n").alias("n"), F.sum("exposure").alias("exposure"), F.count(e).alias("n_months"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("bias"),
        F.avg(F.when(e.isNotNull(), F.col("pred_in_actual_ci").cast("double"))).alias("ci_coverage_rate"))


def bias_verdict(bias: Column, neutral: float = 0.0005) -> Column:
    return (F.when(bias.isNull(), F.lit(None).cast("string"))
            .when(F.abs(bias) < neutral, "neutral").when(bias > 0, "over").otherwise("under"))


def segment_backtest(df: DataFrame, segments: list[str], month: str, y: str, p: str) -> DataFrame:
    """Per segment (null kept) and month: counts, rates, error, and the segment's rows."""
    m = monthly_rates(df, [*segments, month], y, p)
    totals = m.groupBy(*segments).agg(F.sum("n").alias("n_rows"))
    out = join_null_safe(m, totals, segments, "left")
    return out.select(*segments, month, "n", F.col("n_labeled").cast("long").alias("n_labeled"),
                      "pred_rate", "actual_rate", (F.col("pred_rate") - F.col("actual_rate")).alias("error"),
                      F.col("n_rows").cast("long").alias("n_rows"))


def last_n_months(monthly: DataFrame, by: list[str], month: str, n: int = 12) -> DataFrame:
    """The ``n`` latest months per group (all of them if fewer)."""
    w = Window.partitionBy(*by).orderBy(F.col(month).desc())
    return monthly.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def first_n_segments(monthly: DataFrame, segment: str, n: int = 3) -> DataFrame:
    """Rows of the first ``n`` segment values in key order (null last), never by size."""
    keys = monthly.select(F.col(segment).alias("_k")).distinct().orderBy(
        F.col("_k").asc_nulls_last()).limit(n)
    return monthly.join(F.broadcast(keys), F.col(segment).eqNullSafe(F.col("_k")), "left_semi")


def report_table(monthly: DataFrame, month: str, rate_cols: list[str], count_cols: list[str]) -> DataFrame:
    """Export form: ``YYYY-MM`` months, integer counts and percent text ('' for null)."""
    return monthly.select(F.date_format(month, "yyyy-MM").alias(month), *count_cols,
                          *[pct_text(c).alias(c) for c in rate_cols])
