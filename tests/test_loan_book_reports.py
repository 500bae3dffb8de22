"""Back-test, ranking and calibration reports of the deployed default score."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.operators import backtest as bt
from loanlens.operators import binning, ranking
from loanlens.plans import loan_book_reports as lb
from tests.conftest import close

ORACLE_JOBS = {
    "eval_frame": lb.eval_frame,
    "stack_splits": lb.stack_splits,
    "complete_cases": lb.complete_cases,
    "input_checks": lb.input_checks,
    "monthly_actual_vs_predicted": lb.monthly_actual_vs_predicted,
    "monthly_backtest": lb.monthly_backtest,
    "monthly_backtest_weighted": lb.monthly_backtest_weighted,
    "monthly_backtest_ci": lb.monthly_backtest_ci,
    "forecast_kpis": lb.forecast_kpis,
    "forecast_kpis_scoped": lb.forecast_kpis_scoped,
    "ci_coverage": lb.ci_coverage,
    "tolerance_band": lb.tolerance_band,
    "join_actuals": lb.join_actuals,
    "segment_backtest": lb.segment_backtest,
    "last_n_months": lb.last_n_months,
    "first_n_segments": lb.first_n_segments,
    "report_table": lb.report_table,
    "auc_gini": lb.auc_gini,
    "average_precision": lb.average_precision,
    "ks_separation": lb.ks_separation,
    "roc_points": lb.roc_points,
    "pr_points": lb.pr_points,
    "brier_score": lb.brier_score,
    "classification_metrics": lb.classification_metrics,
    "top_fraction_lift": lb.top_fraction_lift,
    "metric_stability": lb.metric_stability,
    "reliability_bins": lb.reliability_bins,
    "model_comparison": lb.model_comparison,
    "weak_pockets": lb.weak_pockets,
}


EIGHT = [(1, 0.9, 1), (2, 0.8, 1), (3, 0.8, 0), (4, 0.6, 0), (5, 0.4, 1), (6, 0.3, 0), (7, 0.2, 0), (8, 0.1, 0)]


@pytest.fixture(scope="module")
def eight(spark):
    return spark.createDataFrame(EIGHT, "id long, p double, y int").withColumn("g", F.lit("all"))


def test_worked_ranking_example(eight):
    r = ranking.ranking_summary(eight, ["g"], "p", "y").collect()[0]
    assert close(r.auc, 0.833333, abs_=1e-6) and close(r.pr_auc, 0.755556, abs_=1e-6)
    assert close(r.ks, 0.6)
    b = ranking.brier(eight, ["g"], "p", "y").collect()[0]
    assert close(b.brier, 0.19375)


def test_worked_top_fraction(eight):
    out = {r.top_frac: r for r in ranking.top_fraction_lift(eight, ["g"], "p", "y", "id", (0.5, 0.25)).collect()}
    half, quarter = out[0.5], out[0.25]
    assert half.k == 4 and close(half.precision_at_top, 0.5) and close(half.threshold, 0.6)
    assert close(half.recall_at_top, 2 / 3) and close(half.lift_vs_base_rate, 4 / 3)
    # the tie at 0.8 goes to the lower id, which is the bad loan
    assert quarter.k == 2 and close(quarter.precision_at_top, 1.0) and close(quarter.threshold, 0.8)
    assert close(quarter.lift_vs_base_rate, 8 / 3)


def test_auc_ignores_order_and_monotone_transform(spark, eight):
    a = ranking.ranking_summary(eight.repartition(3), ["g"], "p", "y").collect()[0].auc
    b = ranking.ranking_summary(eight.withColumn("p", F.exp(F.col("p") * 5)), ["g"], "p", "y").collect()[0].auc
    assert close(a, b)


def test_running_totals_match_brute_force_with_heavy_ties(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, rnd.choice([0.1, 0.2, 0.2, 0.2, 0.5, 0.9]) if i % 3 else rnd.random(), rnd.randint(0, 1))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id long, p double, y int").withColumn("g", F.lit(1))
    got = ranking.ranking_summary(df, ["g"], "p", "y").collect()[0].auc
    pos = [p for _, p, y in rows if y == 1]
    neg = [p for _, p, y in rows if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert close(got, want)


def test_quantile_edges_merge_duplicates(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 1, 2, 3, 4, 5]], "v double")
    edges = binning.quantile_edges(df, [], "v", 4)
    assert edges.collect()[0].edges == [1.0, 3.0, 5.0]
    counts = [r.n for r in binning.bin_counts(df, edges, [], "v").orderBy("bin").collect()]
    assert counts == [7, 2]


def test_bin_by_edges_example(spark):
    df = spark.createDataFrame([(10.0,), (10.5,), (20.0,), (21.0,), (None,)], "v double")
    got = [r.b for r in df.select(binning.bin_by_edges("v", [10, 20]).alias("b")).collect()]
    assert got == [0, 1, 1, 2, None]


def test_backtest_bases_differ_on_partly_labelled_month(spark):
    import datetime as dt
    d = dt.date(2024, 1, 5)
    df = spark.createDataFrame([(d, 0.1, 0), (d, 0.3, 1), (d, 0.8, None)], "m date, p double, y int")
    a = bt.monthly_backtest(df, "m", "y", "p").collect()[0]
    assert a.n == 3 and close(a.pred_bad_rate, 0.4) and close(a.error, -0.1)
    b = bt.backtest_ci(df, "m", "y", "p").collect()[0]
    assert b.n == 2 and close(b.pred_bad_rate, 0.2) and close(b.error, -0.3)


def test_wilson_examples(spark):
    df = spark.createDataFrame([(100, 0.05, 0.05), (20, 0.0, 0.1)], "n long, a double, p double")
    out = df.select(*[v.alias(k) for k, v in bt.wilson_columns(F.col("n"), F.col("a"), F.col("p"),
                                                               bt.wilson_z()).items()]).collect()
    assert close(out[0].actual_ci_lower, 0.021544, abs_=1e-6) and close(out[0].actual_ci_upper, 0.111750, abs_=1e-6)
    assert close(out[0].binom_se, 0.021794, abs_=1e-6)
    assert close(out[1].actual_ci_lower, 0.0) and close(out[1].actual_ci_upper, 0.161125, abs_=1e-6)
    assert out[1].error_z is None


def test_percent_text(spark):
    from loanlens.functions.columns import pct_text
    df = spark.createDataFrame([(0.12345,), (-0.001,), (None,)], "x double")
    assert [r.t for r in df.select(pct_text("x").alias("t")).collect()] == ["12.35%", "-0.10%", ""]


def test_a_missing_column_fails_its_check(spark, sf0001, tmp_path):
    book = spark.read.parquet(f"{sf0001}/loan_book.parquet")
    book.drop("apr").write.parquet(str(tmp_path / "loan_book.parquet"))
    failing = {r["check"]: r["failing"] for r in lb.input_checks(spark, str(tmp_path)).collect()}
    assert failing["required_columns"] == 1


def test_every_pocket_equals_a_run_of_its_own(spark, sf001, tmp_path):
    lb.weak_pockets(spark, sf001, str(tmp_path))
    monthly = spark.read.parquet(str(tmp_path / "monthly"))
    rows = lb.loan_book(spark, sf001).filter("dataset_split = 'test' AND bad_flag IS NOT NULL").withColumn("month", F.trunc("written_date", "month"))
    for column, value in (("segment", None), ("region_code", rows.first()["region_code"])):
        alone = bt.weighted_backtest(rows.filter(F.col(column).eqNullSafe(F.lit(value))), "month", "bad_flag", "champion_score", "exposure")
        mine = monthly.filter((F.col("dimension") == column) & F.col("value").eqNullSafe(F.lit(value))).select("month", "n", "pred_bad_rate", "actual_bad_rate", "error")
        expected, got = sorted(alone.drop("abs_error").collect()), sorted(mine.collect())
        assert len(got) == len(expected) > 0
        assert all(close(a, b) for x, y in zip(got, expected) for a, b in zip(x, y))
