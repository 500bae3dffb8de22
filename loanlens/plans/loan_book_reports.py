"""Evaluation, ranking and back-test reports of the deployed default score.

The loan book carries the deployed model's probability (``champion_score``),
a candidate's (``challenger_score``), the outcome ``bad_flag`` (null while
immature) and the data split. These jobs read it and return report tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import month_start
from loanlens.operators import backtest as bt
from loanlens.operators import binning, profiles, ranking
from loanlens.operators.cumulative import join_null_safe
from loanlens.session import materialized, run_dir
from loanlens.sources import tables

MODEL_FEATURES = ["bureau_score", "dti", "income", "revolving_util", "age_months",
                  "inquiries_6m", "delinquencies_24m", "apr"]


def loan_book(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "loan_book")


def _monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_book(spark, base_dir).withColumn("month", month_start("written_date"))


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_book(spark, base_dir).filter(F.col("bad_flag").isNotNull())


# ---------------------------------------------------------------------------
# Frames.


def eval_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split, month, label and score per loan; non-finite values become null."""
    return bt.eval_frame(loan_book(spark, base_dir), "dataset_split", "bad_flag",
                         "champion_score", "written_date", id_col="loan_id")


def stack_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, test and immature loans stacked by name; immature labels unknown."""
    book = loan_book(spark, base_dir).select("loan_id", "dataset_split", "written_date",
                                             "champion_score", "bad_flag")
    parts = {s: book.filter(F.col("dataset_split") == s).drop("dataset_split")
             for s in ("train", "test", "immature")}
    return bt.stack_splits(parts, "bad_flag").select(
        "loan_id", "dataset_split", "written_date", "champion_score", "bad_flag")


def complete_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelling table: loans with the outcome and all eight features present."""
    cols = ["loan_id", "dataset_split", *MODEL_FEATURES, "bad_flag"]
    df = loan_book(spark, base_dir).select(*cols)
    ok = F.col("bad_flag").isNotNull()
    for c in MODEL_FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.filter(ok)


def _check(name: str, failing: Column) -> Column:
    return F.struct(F.lit(name).alias("check"), failing.cast("long").alias("failing"))


def input_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each validation check of the modelling table with its failing count."""
    df = loan_book(spark, base_dir)
    delivered = spark.read.parquet(tables.table_path(base_dir, "loan_book")).columns  # the declared schema fills gaps with nulls
    missing = [c for c in [*MODEL_FEATURES, "bad_flag"] if c not in delivered]
    y = F.col("bad_flag")
    lab = y.isNotNull()
    incomplete = lab
    some_null = F.lit(False)
    for c in MODEL_FEATURES:
        if c in delivered:
            some_null = some_null | F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
    agg = df.agg(
        F.count_if(lab & ~y.cast("double").isin(0.0, 1.0)).alias("label_domain"),
        F.count_if(lab).alias("_n_lab"),
        F.count_if(lab & (y == 1)).alias("_n_pos"),
        F.count_if(incomplete & some_null).alias("complete_rows"))
    checks = agg.select(F.inline(F.array(
        _check("required_columns", F.lit(len(missing))),
        _check("label_domain", F.col("label_domain")),
        _check("non_empty", F.when(F.col("_n_lab") == 0, 1).otherwise(0)),
        _check("has_positives", F.when(F.col("_n_pos") == 0, 1).otherwise(0)),
        _check("complete_rows", F.col("complete_rows")))))
    return checks.withColumn("passed", F.col("failing") == 0)


# ---------------------------------------------------------------------------
# Back-tests.


def monthly_actual_vs_predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly predicted against actual bad rate with a 10% band."""
    return bt.actual_vs_predicted(_monthly(spark, base_dir), "month", "bad_flag", "champion_score")


def monthly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly back-test: rate over all loans against rate over labelled loans."""
    return bt.monthly_backtest(_monthly(spark, base_dir), "month", "bad_flag", "champion_score",
                               split="dataset_split")


def monthly_backtest_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exposure-weighted monthly predicted and actual bad rates."""
    return bt.weighted_backtest(_monthly(spark, base_dir), "month", "bad_flag", "champion_score",
                                "exposure")


def monthly_backtest_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly back-test on labelled loans with a 95% Wilson interval."""
    return bt.backtest_ci(_monthly(spark, base_dir), "month", "bad_flag", "champion_score")


def forecast_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE, RMSE, bias and month count of the monthly back-test."""
    return bt.error_kpis(monthly_backtest(spark, base_dir), "actual_bad_rate", "pred_bad_rate")


def forecast_kpis_scoped(spark: SparkSession, base_dir: str, scope: tuple[str, ...] = ("test",)) -> DataFrame:
    """KPIs over labelled loans of the chosen splits, with a bias verdict."""
    rows = _monthly(spark, base_dir).filter(F.col("dataset_split").isin(*scope)
                                            & F.col("bad_flag").isNotNull())
    m = bt.monthly_rates(rows, ["month"], "bad_flag", "champion_score")
    k = bt.error_kpis(m, "actual_rate", "pred_rate", months_col=F.count("actual_rate"))
    return k.select(F.lit(",".join(scope)).alias("kpi_scope"), F.lit("unweighted").alias("weighting"),
                    "n_months", "mae", "rmse", "bias", bt.bias_verdict(F.col("bias")).alias("bias_verdict"))


def ci_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of months whose prediction lies in the Wilson interval of the actual rate."""
    m = monthly_backtest_ci(spark, base_dir)
    lab = F.col("actual_bad_rate").isNotNull()
    return m.agg(F.count(F.lit(1)).alias("n_months"),
                 F.avg(F.col("pred_in_actual_ci").cast("double")).alias("ci_coverage_rate"),
                 F.count_if(lab).alias("n_labelled_months"),
                 F.avg(F.when(lab, F.col("pred_in_actual_ci").cast("double"))).alias("ci_coverage_labelled"))


def weak_pockets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where the default model fails: exposure-weighted forecast KPIs of every segment, channel, region and employment group
    on labelled test loans. The monthly table behind them is written to ``out_dir/monthly``."""
    rows = _monthly(spark, base_dir).filter((F.col("dataset_split") == "test") & F.col("bad_flag").isNotNull())
    channel = F.regexp_replace(F.regexp_replace(F.lower("channel"), "-", ""), r"^\s+|\s+$", "")
    dimensions = {"segment": F.col("segment"), "channel": channel, "region_code": F.col("region_code"), "employment": F.col("employment")}
    monthly = bt.grouped_weighted_backtest(rows, dimensions, "month", "bad_flag", "champion_score", "exposure")
    return bt.pocket_kpis(materialized(monthly, out_dir or run_dir(spark, "weak_pockets"), "monthly"))


def portfolio_drift(spark: SparkSession, base_dir: str, features: list[str] | None = None,
                    exclude: tuple[str, ...] = ("loan_id", "written_date", "dataset_split", "bad_flag"),
                    bin_types: tuple[str, ...] = profiles.BIN_TYPES, out_dir: str | None = None) -> DataFrame:
    """PSI of the loans of every other split against the model's training loans, per feature and bin type.

    The training loans are profiled once, into ``out_dir/profile``. ``features`` defaults to all columns but the excluded ones.
    """
    book = loan_book(spark, base_dir)
    chosen = [c for c in (features or book.columns) if c not in exclude]
    path = os.path.join(out_dir or run_dir(spark, "portfolio_drift"), "profile")
    is_train = F.col("dataset_split") == "train"
    profiles.write_profile(book.filter(is_train), chosen, path)
    return profiles.compare_with_profile(book.filter(~is_train), path, "dataset_split", bin_types=bin_types)


def report_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export text of the monthly back-test: YYYY-MM and percent strings."""
    return bt.report_table(monthly_backtest(spark, base_dir), "month",
                           ["pred_bad_rate", "actual_bad_rate", "error"], ["n", "n_labeled"])


def tolerance_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """10% band around each labelled month's actual rate and whether the forecast is in it."""
    return bt.tolerance_band(_monthly(spark, base_dir), "month", "bad_flag", "champion_score")


def join_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly predictions left-joined to monthly actuals; immature months kept."""
    m = _monthly(spark, base_dir)
    pred = m.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.avg("champion_score").alias("pred_rate"))
    act = (m.filter(F.col("bad_flag").isNotNull()).groupBy("month")
           .agg(F.count(F.lit(1)).alias("n_labeled"), F.avg(F.col("bad_flag").cast("double")).alias("actual_rate")))
    out = pred.join(act, "month", "left")
    return out.select("month", "n", "pred_rate",
                      F.coalesce(F.col("n_labeled"), F.lit(0)).cast("long").alias("n_labeled"), "actual_rate")


def segment_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment (null kept) and month: predicted against actual bad rate."""
    return bt.segment_backtest(_monthly(spark, base_dir), ["segment"], "month", "bad_flag", "champion_score")


def last_n_months(spark: SparkSession, base_dir: str, n: int = 12) -> DataFrame:
    """The latest ``n`` months of the segment back-test per segment."""
    seg = segment_backtest(spark, base_dir)
    return bt.last_n_months(seg, ["segment"], "month", n).select(
        "segment", "month", "n", "pred_rate", "actual_rate", "error")


def first_n_segments(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The segment back-test for the first ``n`` segments in key order."""
    seg = segment_backtest(spark, base_dir)
    return bt.first_n_segments(seg, "segment", n).select(
        "segment", "month", "n", "pred_rate", "actual_rate", "error")


# ---------------------------------------------------------------------------
# Ranking and calibration per labelled split.


def auc_gini(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC and Gini of the deployed score per labelled split."""
    return ranking.ranking_summary(_labelled(spark, base_dir), ["dataset_split"], "champion_score",
                                   "bad_flag").select("dataset_split", "n", "n_pos", "auc", "gini")


def roc_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curve per labelled split, one point per distinct score."""
    return ranking.roc_points(_labelled(spark, base_dir), ["dataset_split"], "champion_score", "bad_flag")


def pr_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision-recall curve per labelled split."""
    return ranking.pr_points(_labelled(spark, base_dir), ["dataset_split"], "champion_score", "bad_flag")


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step-wise average precision per labelled split."""
    return ranking.ranking_summary(_labelled(spark, base_dir), ["dataset_split"], "champion_score",
                                   "bad_flag").select("dataset_split", "pr_auc")


def ks_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS separation of bad and good score distributions per labelled split."""
    return ranking.ranking_summary(_labelled(spark, base_dir), ["dataset_split"], "champion_score",
                                   "bad_flag").select("dataset_split", "ks")


def top_fraction_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and lift in the top 1%, 5%, 10% and 20% per labelled split."""
    return ranking.top_fraction_lift(_labelled(spark, base_dir), ["dataset_split"], "champion_score",
                                     "bad_flag", "loan_id")


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts at p > 0.5, accuracy, AUC, Gini and KS per labelled split."""
    df = _labelled(spark, base_dir)
    cm = ranking.confusion_counts(df, ["dataset_split"], "champion_score", "bad_flag", 0.5, strict=True)
    rs = ranking.ranking_summary(df, ["dataset_split"], "champion_score", "bad_flag")
    return join_null_safe(cm, rs, ["dataset_split"], "left").select(
        "dataset_split", "tp", "fp", "tn", "fn", "accuracy", "auc", "gini", "ks")


def brier_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brier score of the deployed probability per labelled split."""
    return ranking.brier(_labelled(spark, base_dir), ["dataset_split"], "champion_score", "bad_flag")


def reliability_bins(spark: SparkSession, base_dir: str, n_bins: int = 10) -> DataFrame:
    """Predicted against observed rate per score decile of the labelled test split."""
    test = _labelled(spark, base_dir).filter(F.col("dataset_split") == "test")
    return reliability_table(test, "champion_score", "bad_flag", n_bins)


def reliability_table(df: DataFrame, score: str, label: str, n_bins: int = 10) -> DataFrame:
    rows = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    edges = binning.quantile_edges(rows, [], score, n_bins)
    binned = binning.with_bins(rows, edges, [], score)
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_pred"),
        F.avg(F.col(label).cast("double")).alias("actual_rate"),
        F.min(score).alias("min_pred"), F.max(score).alias("max_pred"))


def metric_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-split AUC, average precision and Brier score by written month."""
    test = _labelled(spark, base_dir).filter(F.col("dataset_split") == "test").withColumn(
        "month", month_start("written_date"))
    rs = ranking.ranking_summary(test, ["month"], "champion_score", "bad_flag")
    br = ranking.brier(test, ["month"], "champion_score", "bad_flag").drop("n")
    return rs.join(br, "month").select("month", "n", "n_pos", "auc", "pr_auc", "brier")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Champion against challenger on the same labelled test loans, ranked."""
    rows = (_labelled(spark, base_dir)
            .filter((F.col("dataset_split") == "test") & F.col("challenger_score").isNotNull())
            .withColumn("month", month_start("written_date")))
    long = rows.select("loan_id", "month", "bad_flag", F.explode(F.array(
        F.struct(F.lit("champion").alias("model"), F.col("champion_score").alias("score")),
        F.struct(F.lit("challenger").alias("model"), F.col("challenger_score").alias("score")))).alias("m")).select(
        "loan_id", "month", "bad_flag", "m.model", "m.score")
    monthly = bt.monthly_rates(long, ["model", "month"], "bad_flag", "score")
    e = F.col("pred_rate") - F.col("actual_rate")
    fc = monthly.groupBy("model").agg(F.avg(F.abs(e)).alias("monthly_mae"), F.avg(e).alias("monthly_bias"))
    rs = ranking.ranking_summary(long, ["model"], "score", "bad_flag").select("model", "n", "gini", "pr_auc")
    br = ranking.brier(long, ["model"], "score", "bad_flag").select("model", "brier")
    out = rs.join(fc, "model").join(br, "model")
    w = Window.orderBy(F.col("monthly_mae").asc(), F.abs(F.col("monthly_bias")).asc(), F.col("brier").asc(),
                       F.col("gini").desc(), F.col("pr_auc").desc(), F.col("model").asc())
    return out.withColumn("rank", F.row_number().over(w)).select(
        "model", "n", "monthly_mae", "monthly_bias", "brier", "gini", "pr_auc", "rank")
