"""Take-up model diagnostics and APR-range recalibration over priced offers.

The pricing model's take-up probability ``p_hat`` is compared with observed
take-up per APR bin, and recalibrated within the APR ranges of a small range
table. Fitted adjustments are written so that later (or streaming) offers
can be scored without refitting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import clip_prob, finite
from loanlens.operators import binning, calibration, ranking
from loanlens.operators.cumulative import attach_row
from loanlens.session import materialized, run_dir
from loanlens.sources import tables

BAND_EDGES = [10.0, 15.0, 20.0, 25.0, 30.0]


def offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "offers")


def ranges(spark: SparkSession, base_dir: str) -> list[calibration.Range]:
    return calibration.load_ranges(tables.read_table(spark, base_dir, "apr_ranges"))


def bin_by_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """APR band of every offer from the fixed edges 10, 15, 20, 25 and 30."""
    return offers(spark, base_dir).select("offer_id", "apr",
                                          binning.bin_by_edges("apr", BAND_EDGES).alias("bin"))


def bin_quantile(spark: SparkSession, base_dir: str, n_bins: int = 10, out_dir: str | None = None) -> DataFrame:
    """Exact APR deciles of all offers with their edges and counts (the edges
    are written once and read by the bin table and the counts)."""
    df = offers(spark, base_dir)
    edges = materialized(binning.quantile_edges(df, [], "apr", n_bins), out_dir or run_dir(spark, "bin_quantile"),
                         "apr_edges")
    return binning.bin_counts(df.filter(F.col("apr").isNotNull()), edges, [], "apr")


def bin_uniform(spark: SparkSession, base_dir: str, n_bins: int = 10) -> DataFrame:
    """Ten equal-width APR bins over the observed range, the first edge lowered by 0.1%."""
    df = offers(spark, base_dir)
    edges = binning.uniform_edges(df, [], "apr", n_bins, lower_pad=0.001)
    return binning.bin_counts(df.filter(F.col("apr").isNotNull()), edges, [], "apr")


def _apr_binned(df: DataFrame, n_bins: int, work_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows with their APR quantile bin, and the edges; with ``work_dir`` both
    are written once, so the reports over the bins do not recompute the exact
    quantiles from the raw rows for every aggregate."""
    edges = materialized(binning.quantile_edges(df, [], "apr", n_bins), work_dir, "apr_edges")
    return materialized(binning.with_bins(df, edges, [], "apr"), work_dir, "binned"), edges


def calibration_by_bin(spark: SparkSession, base_dir: str, n_bins: int = 10,
                       out_dir: str | None = None) -> DataFrame:
    """Observed minus predicted take-up per APR decile."""
    binned, _ = _apr_binned(offers(spark, base_dir), n_bins, out_dir or run_dir(spark, "calibration_by_bin"))
    return calibration.calibration_by_bin(binned, "apr", "p_hat", "take_up")


def residuals_by_bin(spark: SparkSession, base_dir: str, n_bins: int = 25,
                     out_dir: str | None = None) -> DataFrame:
    """Take-up residuals summarised over 25 APR bins."""
    binned, _ = _apr_binned(offers(spark, base_dir), n_bins, out_dir or run_dir(spark, "residuals_by_bin"))
    return calibration.residuals_by_bin(binned, "apr", "p_hat", "take_up")


def log_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clipped take-up probability, its log-odds and back."""
    df = offers(spark, base_dir)
    cols = calibration.log_odds_roundtrip(df, "p_hat")
    return df.select("offer_id", *[v.alias(k) for k, v in cols.items()])


def threshold_flag(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Expected take-up flag: 1 when ``p_hat >= threshold``."""
    return offers(spark, base_dir).select("offer_id", "p_hat",
                                          calibration.threshold_flag("p_hat", threshold).alias("flag"))


def auc_by_bin(spark: SparkSession, base_dir: str, n_bins: int = 10, out_dir: str | None = None) -> DataFrame:
    """Take-up AUC within each APR decile of labelled offers, and overall."""
    lab = offers(spark, base_dir).filter(F.col("take_up").isNotNull())
    binned, edges = _apr_binned(lab, n_bins, out_dir or run_dir(spark, "auc_by_bin"))
    per_bin = ranking.ranking_summary(binned.filter(F.col("bin").isNotNull()), ["bin"], "p_hat", "take_up")
    rates = binned.filter(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.count(F.lit(1)).alias("count"), F.avg(F.col("take_up").cast("double")).alias("event_rate"))
    table = binning.bins_table(edges, [])
    per_bin = (rates.join(per_bin.select("bin", "auc", "gini"), "bin", "left").join(table, "bin", "left")
               .select(F.col("bin").cast("string").alias("bin"), "lower", "upper", "count",
                       "event_rate", "auc", "gini"))
    overall = ranking.ranking_summary(lab.withColumn("_g", F.lit(1)), ["_g"], "p_hat", "take_up")
    rate = lab.agg(F.count(F.lit(1)).alias("count"), F.avg(F.col("take_up").cast("double")).alias("event_rate"))
    glob = attach_row(rate, overall.select("auc", "gini")).select(
        F.lit("GLOBAL").alias("bin"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), "count", "event_rate", "auc", "gini")
    return per_bin.unionByName(glob)


def _recalibrate(spark: SparkSession, base_dir: str, mode: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """The fitted parameters per range and all offers adjusted by them, written to ``out_dir`` as ``params`` and ``adjusted``."""
    out_dir = out_dir or run_dir(spark, f"recalibrate_{mode}")
    df, rs = offers(spark, base_dir), ranges(spark, base_dir)
    params = materialized(calibration.fit(spark, df, rs, mode, "apr", "p_hat", "take_up"), out_dir, "params")
    return params, materialized(calibration.apply(df, params, rs, mode, "apr", "p_hat"), out_dir, "adjusted")


def recalibrate_mean_scale(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scale take-up probabilities per APR range to the range's observed rate."""
    return _recalibrate(spark, base_dir, "mean_scale", out_dir)[1].select("offer_id", "range_name", "k", "p_adj")


def recalibrate_logit_shift(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shift take-up log-odds per APR range by the observed-minus-predicted gap."""
    return _recalibrate(spark, base_dir, "logit_shift", out_dir)[1].select("offer_id", "range_name", "delta", "p_adj")


def recalibrate_platt(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Platt scaling per APR range: the fitted intercept and slope of each range."""
    return _recalibrate(spark, base_dir, "platt", out_dir)[0].select("range_name", "n", "a", "b")


def run_takeup_recalibration(spark: SparkSession, base_dir: str, out_dir: str,
                             modes: tuple[str, ...] = calibration.MODES) -> dict[str, str]:
    """Fit, write and apply every mode; write adjusted offers and the before/after report."""
    df = offers(spark, base_dir)
    rs = ranges(spark, base_dir)
    paths: dict[str, str] = {}
    reports = []
    for mode in modes:
        params_path = os.path.join(out_dir, "params", mode)
        calibration.fit(spark, df, rs, mode, "apr", "p_hat", "take_up").write.mode(
            "overwrite").parquet(params_path)
        params = spark.read.parquet(params_path)
        adj = calibration.apply(df, params, rs, mode, "apr", "p_hat", clip_unmatched=False)
        scored_path = os.path.join(out_dir, "scored", mode)
        adj.select("offer_id", "range_name", "p_hat", "p_adj", F.lit(mode).alias("mode")).write.mode(
            "overwrite").parquet(scored_path)
        scored = spark.read.parquet(scored_path).join(df.select("offer_id", "take_up"), "offer_id")
        reports.append(calibration.before_after(scored, "p_hat", "take_up").withColumn("mode", F.lit(mode)))
        paths[mode] = params_path
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    report_path = os.path.join(out_dir, "report")
    report.select("mode", "range_name", "n", "take_up_rate", "mean_before", "mean_after",
                  "brier_before", "brier_after").write.mode("overwrite").parquet(report_path)
    paths["report"] = report_path
    return paths


def takeup_recalibration(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take-up calibration per APR range before and after each adjustment mode."""
    paths = run_takeup_recalibration(spark, base_dir, out_dir or run_dir(spark, "takeup_recalibration"))
    return spark.read.parquet(paths["report"])


def takeup_out_of_time(spark: SparkSession, base_dir: str, out_dir: str | None = None, cut: str = "2024-01-01", threshold: float = 0.5) -> DataFrame:
    """Whether take-up recalibrated on offers before ``cut`` holds for those from then on, per APR range.

    Writes the fitted shifts to ``out_dir/params`` and every later offer with its adjusted probability and 0/1 flag to
    ``out_dir/decided``. Outcomes from the cut on serve only to judge.
    """
    out_dir = out_dir or run_dir(spark, "takeup_out_of_time")
    rs = ranges(spark, base_dir)
    df = offers(spark, base_dir).withColumns({c: finite(c) for c in ("apr", "p_hat", "take_up")})
    early = F.col("offered_at") < F.lit(cut).cast("timestamp_ntz")
    params = materialized(calibration.fit(spark, df.filter(early), rs, "logit_shift", "apr", "p_hat", "take_up"), out_dir, "params")
    later = calibration.apply(df.filter(~early), params, rs, "logit_shift", "apr", "p_hat")
    decided = materialized(later.select("offer_id", "range_name", clip_prob("p_hat").alias("p_hat"), "p_adj", "take_up",
                                        F.when(F.col("p_adj") >= threshold, 1).otherwise(0).alias("y_adj")), out_dir, "decided")
    known = F.col("take_up").isNotNull()
    mean = lambda x: F.avg(F.when(known, x))
    error = lambda p: mean(F.pow(F.col(p) - F.col("take_up"), 2))
    return decided.groupBy("range_name").agg(
        F.count("*").alias("n"), F.count("take_up").alias("n_labelled"), F.avg("take_up").alias("take_up_rate"),
        mean(F.col("p_hat")).alias("mean_before"), mean(F.col("p_adj")).alias("mean_after"), error("p_hat").alias("brier_before"),
        error("p_adj").alias("brier_after"), F.count_if(F.col("y_adj") == 1).alias("n_flagged"),
        F.avg(F.when(F.col("y_adj") == 1, F.col("take_up"))).alias("flagged_take_up_rate"))
