"""Model monitoring of application cohorts: data profile, drift, tests and live performance.

The applications extract holds a ``baseline`` cohort (the development
population) and a ``current`` cohort (recent applicants, outcomes partly
known). Every job compares the two with the cohort as the side tag.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import finite, is_nonfinite
from loanlens.operators import drift, ranking
from loanlens.operators.cumulative import attach_row
from loanlens.session import materialized, run_dir
from loanlens.sources import tables

NUMERIC = ["bureau_score", "revolving_util", "income", "dti", "age_months", "inquiries_6m"]
CATEGORICAL = ["region_code", "employment", "housing"]
NOT_FEATURES = {"application_id", "cohort", "applied_date", "prediction", "target"}
SIDES = (drift.BASE, drift.CUR)


def applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both cohorts, with NaN and infinite doubles turned into null on entry."""
    return clean_periods(tables.read_table(spark, base_dir, "applications"))


def monitored_features(df: DataFrame) -> tuple[list[str], list[str]]:
    """Numeric and non-numeric monitored columns (all but ids, dates, score and target)."""
    num, cat = [], []
    for f in df.schema.fields:
        if f.name in NOT_FEATURES:
            continue
        (num if f.dataType.typeName() in ("double", "integer", "long", "float") else cat).append(f.name)
    return num, cat


def _numeric_long(spark: SparkSession, base_dir: str, features: list[str] | None = None) -> DataFrame:
    return drift.long_numeric(applications(spark, base_dir), "cohort", features or NUMERIC)


def _categorical_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift.long_categorical(applications(spark, base_dir), "cohort", CATEGORICAL)


def load_periods(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both cohorts to ``out_dir/periods``, non-finite values as null, and count
    rows, nulls after entry and non-finite source values per cohort and column."""
    write_periods(spark, base_dir, out_dir or run_dir(spark, "load_periods"))
    raw = tables.read_table(spark, base_dir, "applications").filter(F.col("cohort").isin(*SIDES))
    cols = [c for c in raw.columns if c not in ("application_id", "cohort")]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        bad = is_nonfinite(c) if raw.schema[c].dataType.typeName() == "double" else F.lit(False)
        aggs.append(F.count_if(F.col(c).isNull() | bad).alias(f"_null_{c}"))
        aggs.append(F.count_if(bad).alias(f"_nf_{c}"))
    wide = raw.groupBy("cohort").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_null_{c}").alias("n_null"),
                              F.col(f"_nf_{c}").alias("n_nonfinite")) for c in cols])
    return wide.select("cohort", F.col("_n").alias("n_rows"), F.inline(rows)).select(
        "cohort", "column", "n_rows", "n_null", "n_nonfinite")


def write_periods(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write both cohorts, non-finite values as null, partitioned by cohort."""
    path = os.path.join(out_dir, "periods")
    applications(spark, base_dir).write.mode("overwrite").partitionBy("cohort").parquet(path)
    return path


def psi_own_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simple PSI of each numeric feature, each cohort binned over its own range."""
    return drift.own_range_psi(_numeric_long(spark, base_dir))


def psi_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-bin PSI contributions of numeric features on baseline decile edges."""
    contrib, _ = drift.quantile_psi(_numeric_long(spark, base_dir))
    return contrib


def psi_quantile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``psi_quantile`` with sketch-based baseline deciles for very large cohorts."""
    contrib, _ = drift.quantile_psi(_numeric_long(spark, base_dir), approx=True)
    return contrib


def psi_equal_width(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI of numeric features on ten equal-width bins over the baseline range."""
    long = _numeric_long(spark, base_dir)
    contrib, edges = drift.equal_width_psi(long)
    out = drift.total_psi(contrib).join(drift.out_of_range(long, edges), "feature", "left")
    return out.select("feature", "psi", F.coalesce(F.col("n_out_of_range"), F.lit(0)).cast("long")
                      .alias("n_out_of_range"), drift.flag(F.col("psi")).alias("flag"))


def psi_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI contributions of categorical features over the union of categories."""
    return drift.psi_by_category(_categorical_long(spark, base_dir))


def clean_periods(df: DataFrame) -> DataFrame:
    """Both cohorts of an applications frame, NaN and infinite doubles as null."""
    df = df.filter(F.col("cohort").isin(*SIDES))
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    return df.withColumns({c: finite(c) for c in doubles})


def psi_report_of(apps: DataFrame, work_dir: str | None = None) -> DataFrame:
    """PSI report of every monitored feature; with ``work_dir`` it is built from
    value histograms written there (one scan of the extract per histogram)."""
    num, cat = monitored_features(apps)
    num_hist = materialized(drift.histogram(drift.long_numeric(apps, "cohort", num)), work_dir, "numeric_histogram")
    cat_hist = (materialized(drift.histogram(drift.long_categorical(apps, "cohort", cat)), work_dir,
                         "categorical_histogram") if cat else None)
    return drift.psi_report(num_hist, cat_hist)


def score_drift_of(apps: DataFrame, long: DataFrame | None = None) -> DataFrame:
    """Score PSI on baseline deciles; ``long`` may give the score's long table
    or histogram when the caller already has one."""
    long = long if long is not None else drift.long_numeric(apps, "cohort", ["prediction"])
    contrib, edges = drift.quantile_psi(long)
    tot = drift.side_totals(long)
    out = (tot.join(drift.total_psi(contrib), "feature", "left")
           .join(drift.out_of_range(long, edges), "feature", "left"))
    return out.select(F.col("base_total").cast("long").alias("n_base"), F.col("cur_total").cast("long").alias("n_cur"),
                      F.coalesce(F.col("n_out_of_range"), F.lit(0)).cast("long").alias("n_out_of_range"),
                      "psi", drift.flag(F.col("psi")).alias("flag"))


def live_performance_of(apps: DataFrame) -> DataFrame:
    cur = apps.filter((F.col("cohort") == drift.CUR) & F.col("target").isNotNull())
    y, p = F.col("target").cast("double"), F.col("prediction")
    counts = cur.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("target") == 1).alias("n_pos"),
                     F.avg((p - y) * (p - y)).alias("brier"), F.avg(y).alias("bad_rate"))
    auc = ranking.ranking_summary(cur, [], "prediction", "target").select("auc")
    return attach_row(counts, auc).select("n", "n_pos", "auc", "brier", "bad_rate")


HISTOGRAMS = ("numeric_histogram", "categorical_histogram", "score_histogram")


def value_histograms(apps: DataFrame, work_dir: str | None = None) -> dict[str, DataFrame]:
    """How often each value of the monitored features and the score occurs per cohort, one table per kind, written to ``work_dir``.

    Histograms of different rows add up, so those of a fixed baseline can be kept.
    """
    num, cat = monitored_features(apps)
    longs = (drift.long_numeric(apps, "cohort", num), drift.long_categorical(apps, "cohort", cat), drift.long_numeric(apps, "cohort", ["prediction"]))
    return {name: materialized(drift.histogram(long), work_dir, name) for name, long in zip(HISTOGRAMS, longs)}


def monitoring_report_of(apps: DataFrame, work_dir: str | None = None, baseline: dict[str, DataFrame] | None = None) -> DataFrame:
    """Feature drift, statistical tests, score drift and live performance as one long table.

    Every drift section is built from value histograms, so the applications are
    scanned once per histogram rather than once per section and edge table. With
    the histograms of a ``baseline`` already at hand, ``apps`` needs no baseline rows.
    """
    none = F.lit(None).cast("string")
    found = value_histograms(apps, work_dir)
    if baseline is not None:
        found = {name: found[name].unionByName(baseline[name]) for name in HISTOGRAMS}
    num_hist, cat_hist, score_hist = (found[name] for name in HISTOGRAMS)

    def two(stat: str, p: str):
        return F.inline(F.array(F.struct(F.lit("statistic").alias("metric"), F.col(stat).alias("value")),
                                F.struct(F.lit("p_value").alias("metric"), F.col(p).alias("value"))))

    psi = drift.psi_report(num_hist, cat_hist).select(F.lit("psi").alias("section"), "feature", F.lit("psi").alias("metric"),
                                     F.col("psi").alias("value"), "flag")
    ks = drift.ks_test(num_hist.filter(F.col("feature").isin(NUMERIC))).select(
        F.lit("ks").alias("section"), "feature", two("statistic", "p_value")).withColumn("flag", none)
    chi = drift.chi_square_test(cat_hist.filter(F.col("feature").isin(CATEGORICAL))).select(
        F.lit("chi_square").alias("section"), "feature", two("statistic", "p_value")).withColumn("flag", none)
    score = score_drift_of(apps, score_hist).select(F.lit("score").alias("section"), F.lit("prediction").alias("feature"),
                                        F.lit("psi").alias("metric"), F.col("psi").alias("value"), "flag")
    perf = live_performance_of(apps).filter(F.col("n") > 0).select(
        F.lit("performance").alias("section"), F.lit("prediction").alias("feature"),
        F.inline(F.array(F.struct(F.lit("auc").alias("metric"), F.col("auc").alias("value")),
                         F.struct(F.lit("brier").alias("metric"), F.col("brier").alias("value")),
                         F.struct(F.lit("bad_rate").alias("metric"), F.col("bad_rate").alias("value"))))
    ).withColumn("flag", none)
    return psi.unionByName(ks).unionByName(chi).unionByName(score).unionByName(perf)


def psi_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """PSI of every monitored feature with kind, flag and rank, most drifted first;
    the value histograms it reads are written below ``out_dir``."""
    return psi_report_of(applications(spark, base_dir), out_dir or run_dir(spark, "psi_report"))


def drift_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each monitored feature's PSI with its traffic-light flag."""
    return psi_report(spark, base_dir).select("feature", "psi", "flag")


def ks_drift(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-sample KS test of each numeric feature between the cohorts, from a
    value histogram written below ``out_dir``."""
    hist = materialized(drift.histogram(_numeric_long(spark, base_dir)), out_dir or run_dir(spark, "ks_drift"),
                        "numeric_histogram")
    return drift.ks_test(hist)


def chi_square_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square homogeneity test of each categorical feature's mix."""
    return drift.chi_square_test(_categorical_long(spark, base_dir))


def score_drift(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """PSI of the model score between the cohorts, on baseline deciles, from a
    score histogram written below ``out_dir``."""
    apps = applications(spark, base_dir)
    hist = materialized(drift.histogram(drift.long_numeric(apps, "cohort", ["prediction"])),
                        out_dir or run_dir(spark, "score_drift"), "score_histogram")
    return score_drift_of(apps, hist)


def live_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC, Brier score and bad rate on current applications with a known outcome."""
    return live_performance_of(applications(spark, base_dir))


def run_monitoring(spark: SparkSession, base_dir: str, out_dir: str, run_date: str) -> str:
    """Write the cleaned periods and the report for ``run_date`` (a ``run_date`` partition).

    The report is built from the written periods, so the raw extract is read
    and cleaned once and every section reads the compact cleaned table.
    """
    periods = spark.read.parquet(write_periods(spark, base_dir, out_dir))
    path = os.path.join(out_dir, "report")
    report = monitoring_report_of(periods, out_dir).withColumn("run_date", F.lit(run_date).cast("date"))
    report.write.mode("overwrite").partitionBy("run_date").parquet(path)
    return path


def monitoring_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, run_date: str | None = None) -> DataFrame:
    """The monitoring run end to end: both periods, and the report for ``run_date`` (default today), which is returned."""
    run_date = run_date or datetime.date.today().isoformat()
    path = run_monitoring(spark, base_dir, out_dir or run_dir(spark, "monitoring"), run_date)
    return spark.read.parquet(path).filter(F.col("run_date") == F.lit(run_date).cast("date")).drop("run_date")
