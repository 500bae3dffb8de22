"""Calibration diagnostics and per-range recalibration of probability scores.

Diagnostics compare predicted and observed rates per bin of a driver column
(APR for take-up models). Recalibration is split into *fit* (one aggregate
over labelled rows, returning a tiny per-range parameter table) and *apply*
(a narrow projection), so fitted parameters can score unlabelled or
streaming rows. Errors here are observed minus predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import EPS, clip, clip_prob, finite, logit, sigmoid
from loanlens.operators import binning

MODES = ("mean_scale", "logit_shift", "platt")


# ---------------------------------------------------------------------------
# Diagnostics per bin.


def calibration_by_bin(binned: DataFrame, x: str, p: str, y: str, bin_col: str = "bin") -> DataFrame:
    """Per occupied bin: count, means, observed rate, median prediction, range
    of ``x`` and the calibration error (observed minus predicted)."""
    rows = binned.filter(F.col(bin_col).isNotNull())
    agg = rows.groupBy(bin_col).agg(
        F.count(F.lit(1)).alias("count"), F.avg(x).alias("apr_mean"), F.avg(p).alias("pred_mean"),
        F.avg(F.col(y).cast("double")).alias("event_rate"), F.min(x).alias("apr_min"),
        F.max(x).alias("apr_max"))
    med = binning.exact_median(rows, [bin_col], p, "pred_median")
    out = agg.join(med, bin_col, "left")
    err = F.col("event_rate") - F.col("pred_mean")
    return out.select(bin_col, "count", "apr_mean", "pred_mean", "event_rate", "pred_median",
                      "apr_min", "apr_max", err.alias("cal_error"), F.abs(err).alias("cal_error_abs"))


def residuals_by_bin(binned: DataFrame, x: str, p: str, y: str, bin_col: str = "bin") -> DataFrame:
    """Per occupied bin: count (all rows), and mean, median and sample deviation
    of the residual ``y - p`` over rows with a label."""
    rows = binned.filter(F.col(bin_col).isNotNull()).withColumn(
        "_resid", F.col(y).cast("double") - F.col(p).cast("double"))
    agg = rows.groupBy(bin_col).agg(
        F.count(F.lit(1)).alias("count"), F.avg(x).alias("apr_mean"),
        F.avg("_resid").alias("resid_mean"), F.stddev_samp("_resid").alias("resid_std"),
        F.min(x).alias("apr_min"), F.max(x).alias("apr_max"))
    med = binning.exact_median(rows, [bin_col], "_resid", "resid_median")
    out = agg.join(med, bin_col, "left")
    return out.select(bin_col, "count", "apr_mean", "resid_mean", "resid_median", "resid_std",
                      "apr_min", "apr_max")


def log_odds_roundtrip(df: DataFrame, p: str, eps: float = EPS) -> dict[str, Column]:
    """Clipped probability, its log-odds and the probability recovered from them."""
    z = logit(p, eps)
    return {"p_clipped": clip_prob(p, eps), "logit": z, "p_back": sigmoid(z)}


def threshold_flag(p: str | Column, t: float = 0.5) -> Column:
    """1 when ``p >= t``, else 0; null for a null or NaN probability."""
    x = finite(p)
    return F.when(x.isNotNull(), F.when(x >= F.lit(t), 1).otherwise(0))


# ---------------------------------------------------------------------------
# Ranges.


@dataclass(frozen=True)
class Range:
    """``[lower, upper)`` with open ends for null bounds."""

    name: str
    lower: float | None
    upper: float | None

    def contains(self, x: Column) -> Column:
        if self.lower is None and self.upper is None:
            return F.lit(True)
        cond = x.isNotNull()
        if self.lower is not None:
            cond = cond & (x >= F.lit(self.lower))
        if self.upper is not None:
            cond = cond & (x < F.lit(self.upper))
        return cond


def load_ranges(ranges: DataFrame, name: str = "range_name", lower: str = "min_apr",
                upper: str = "max_apr") -> list[Range]:
    """Collect a range table (a small configuration table) and validate it.

    Repeated names and overlapping ranges are rejected, so every value falls in
    at most one range.
    """
    rows = ranges.select(name, lower, upper).collect()
    out = [Range(r[0], r[1], r[2]) for r in rows]
    names = [r.name for r in out]
    if len(set(names)) != len(names):
        raise ValueError(f"repeated range names: {sorted(n for n in set(names) if names.count(n) > 1)}")
    for r in out:
        if r.lower is not None and r.upper is not None and r.lower >= r.upper:
            raise ValueError(f"empty range {r.name}")
    inf = float("inf")
    spans = sorted(((r.lower if r.lower is not None else -inf, r.upper if r.upper is not None else inf, r.name)
                    for r in out))
    for (lo1, hi1, n1), (lo2, hi2, n2) in zip(spans, spans[1:]):
        if lo2 < hi1:
            raise ValueError(f"ranges {n1} and {n2} overlap")
    return out


def range_of(x: str | Column, ranges: list[Range]) -> Column:
    """Name of the range holding ``x`` (null when none does)."""
    v = F.col(x) if isinstance(x, str) else x
    expr = F.lit(None).cast("string")
    for r in reversed(ranges):
        expr = F.when(r.contains(v), F.lit(r.name)).otherwise(expr)
    return expr


# ---------------------------------------------------------------------------
# Fit and apply.


def fit_mean_scale(labelled: DataFrame, p: str, y: str, eps: float = EPS) -> DataFrame:
    """Per range: ``k = mean(y) / mean(p)`` (1 when the mean prediction is not positive)."""
    agg = labelled.groupBy("range_name").agg(F.count(F.lit(1)).alias("n"),
                                             F.avg(clip_prob(p, eps)).alias("_mp"),
                                             F.avg(F.col(y).cast("double")).alias("_my"))
    return agg.select("range_name", "n", F.when(F.col("_mp") > 0, F.col("_my") / F.col("_mp"))
                      .otherwise(F.lit(1.0)).alias("k"))


def fit_logit_shift(labelled: DataFrame, p: str, y: str, eps: float = EPS) -> DataFrame:
    """Per range: ``delta = logit(mean y) - logit(mean p)``."""
    agg = labelled.groupBy("range_name").agg(F.count(F.lit(1)).alias("n"),
                                             F.avg(clip_prob(p, eps)).alias("_mp"),
                                             F.avg(F.col(y).cast("double")).alias("_my"))
    return agg.select("range_name", "n", (logit(F.col("_my"), eps) - logit(F.col("_mp"), eps)).alias("delta"))


def fit_platt(spark: SparkSession, labelled: DataFrame, p: str, y: str, eps: float = EPS,
              max_iter: int = 50, tol: float = 1e-12) -> DataFrame:
    """Per range: ``a, b`` minimising the summed logistic loss of ``y`` given
    ``a + b * logit(p)`` plus ``b^2 / 2``.

    Newton's method on sufficient statistics: each iteration is one grouped
    aggregate of gradient and Hessian for every range at once, and only the
    2x2 systems (a handful of numbers per range) come back to the driver. A
    range whose labels are all one class gets ``a = delta`` of the logit
    shift and ``b = 1``.
    """
    data = labelled.select("range_name", logit(p, eps).alias("_z"),
                           F.col(y).cast("double").alias("_y")).persist()
    try:
        counts = {r.range_name: (r.n, r.pos) for r in data.groupBy("range_name").agg(
            F.count(F.lit(1)).alias("n"), F.sum("_y").alias("pos")).collect()}
        params = {name: (0.0, 0.0) for name, (n, pos) in counts.items() if 0 < pos < n}
        for _ in range(max_iter):
            if not params:
                break
            a_expr = range_of_param(params, 0)
            b_expr = range_of_param(params, 1)
            eta = a_expr + b_expr * F.col("_z")
            mu = sigmoid(eta)
            w = mu * (F.lit(1.0) - mu)
            r = mu - F.col("_y")
            stats = data.filter(F.col("range_name").isin(list(params))).groupBy("range_name").agg(
                F.sum(r).alias("ga"), F.sum(r * F.col("_z")).alias("gb"), F.sum(w).alias("haa"),
                F.sum(w * F.col("_z")).alias("hab"), F.sum(w * F.col("_z") * F.col("_z")).alias("hbb")).collect()
            moved = 0.0
            for s in stats:
                a, b = params[s.range_name]
                ga, gb = s.ga, s.gb + b
                haa, hab, hbb = s.haa, s.hab, s.hbb + 1.0
                det = haa * hbb - hab * hab
                if det <= 0:
                    continue
                da = (hbb * ga - hab * gb) / det
                db = (haa * gb - hab * ga) / det
                params[s.range_name] = (a - da, b - db)
                moved = max(moved, abs(da), abs(db))
            if moved < tol:
                break
    finally:
        data.unpersist()
    fallback = fit_logit_shift(labelled, p, y, eps)
    fitted = spark.createDataFrame([(k, float(a), float(b)) for k, (a, b) in params.items()],
                                   "range_name string, _a double, _b double")
    out = fallback.join(fitted, "range_name", "left")
    return out.select("range_name", "n", F.coalesce(F.col("_a"), F.col("delta")).alias("a"),
                      F.coalesce(F.col("_b"), F.lit(1.0)).alias("b"))


def range_of_param(params: dict[str, tuple[float, float]], i: int) -> Column:
    """The ``i``-th fitted parameter of the row's range, as a literal lookup."""
    expr = F.lit(0.0)
    for name, values in params.items():
        expr = F.when(F.col("range_name") == F.lit(name), F.lit(float(values[i]))).otherwise(expr)
    return expr


def fit(spark: SparkSession, offers: DataFrame, ranges: list[Range], mode: str, x: str, p: str, y: str,
        eps: float = EPS) -> DataFrame:
    """Fit one mode's per-range parameters on the labelled rows of ``offers``.

    Returns ``range_name, n, k, delta, a, b`` (the columns of other modes null);
    ranges without labelled rows have no row.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    labelled = (offers.withColumn("range_name", range_of(x, ranges))
                .filter(F.col("range_name").isNotNull() & F.col(y).isNotNull()))
    null = F.lit(None).cast("double")
    if mode == "mean_scale":
        f = fit_mean_scale(labelled, p, y, eps)
        return f.select("range_name", "n", "k", null.alias("delta"), null.alias("a"), null.alias("b"))
    if mode == "logit_shift":
        f = fit_logit_shift(labelled, p, y, eps)
        return f.select("range_name", "n", null.alias("k"), "delta", null.alias("a"), null.alias("b"))
    f = fit_platt(spark, labelled, p, y, eps)
    return f.select("range_name", "n", null.alias("k"), null.alias("delta"), "a", "b")


def apply(df: DataFrame, params: DataFrame, ranges: list[Range], mode: str, x: str, p: str,
          out_col: str = "p_adj", eps: float = EPS, clip_unmatched: bool = True) -> DataFrame:
    """Adjusted probability per row from fitted per-range parameters.

    Rows outside every range, or in a range without parameters, keep their
    probability (clipped when ``clip_unmatched``). The parameter table has
    one row per range, so it is broadcast.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    rows = df.withColumn("range_name", range_of(x, ranges))
    joined = rows.join(F.broadcast(params.withColumnRenamed("n", "_fit_n")), "range_name", "left")
    pc = clip_prob(p, eps)
    if mode == "mean_scale":
        adj = clip(F.col("k") * pc, eps, 1 - eps)
        has = F.col("k").isNotNull()
    elif mode == "logit_shift":
        adj = clip(sigmoid(logit(p, eps) + F.col("delta")), eps, 1 - eps)
        has = F.col("delta").isNotNull()
    else:
        adj = clip(sigmoid(F.col("a") + F.col("b") * logit(p, eps)), eps, 1 - eps)
        has = F.col("a").isNotNull()
    keep = pc if clip_unmatched else F.col(p)
    return joined.withColumn(out_col, F.when(has, adj).otherwise(keep)).drop("_fit_n")


def before_after(adjusted: DataFrame, p: str, y: str, adj: str = "p_adj") -> DataFrame:
    """Per range, over labelled rows: take-up rate, mean and Brier score before and after."""
    lab = adjusted.filter(F.col("range_name").isNotNull() & F.col(y).isNotNull())
    yv, pv, av = F.col(y).cast("double"), F.col(p).cast("double"), F.col(adj)
    return lab.groupBy("range_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg(yv).alias("take_up_rate"), F.avg(pv).alias("mean_before"),
        F.avg(av).alias("mean_after"), F.avg((pv - yv) * (pv - yv)).alias("brier_before"),
        F.avg((av - yv) * (av - yv)).alias("brier_after"))

