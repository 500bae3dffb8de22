"""Take-up diagnostics and APR-range recalibration."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loanlens.operators import calibration
from loanlens.plans import offer_jobs as oj
from tests.conftest import close

ORACLE_JOBS = {
    "bin_by_edges": oj.bin_by_edges,
    "bin_quantile": oj.bin_quantile,
    "bin_uniform": oj.bin_uniform,
    "calibration_by_bin": oj.calibration_by_bin,
    "residuals_by_bin": oj.residuals_by_bin,
    "log_odds": oj.log_odds,
    "threshold_flag": oj.threshold_flag,
    "auc_by_bin": oj.auc_by_bin,
    "recalibrate_mean_scale": oj.recalibrate_mean_scale,
    "recalibrate_logit_shift": oj.recalibrate_logit_shift,
    "takeup_out_of_time": oj.takeup_out_of_time,
}


def _two_offers(spark):
    return spark.createDataFrame([(1, 15.0, 0.2, 0), (2, 15.0, 0.4, 1)],
                                 "offer_id long, apr double, p_hat double, take_up int")


def test_worked_mean_scale_and_logit_shift(spark):
    df = _two_offers(spark)
    rs = [calibration.Range("all", None, None)]
    for mode, param, value, outs in [("mean_scale", "k", 1.666667, [0.333333, 0.666667]),
                                     ("logit_shift", "delta", 0.847298, [0.368421, 0.608696])]:
        params = calibration.fit(spark, df, rs, mode, "apr", "p_hat", "take_up")
        got = calibration.apply(df, params, rs, mode, "apr", "p_hat").orderBy("offer_id").collect()
        assert close(got[0][param], value, abs_=1e-6)
        assert all(close(g.p_adj, o, abs_=1e-6) for g, o in zip(got, outs))


def test_platt_reaches_the_penalised_optimum(spark, sf001):
    df = oj.offers(spark, sf001)
    rs = oj.ranges(spark, sf001)
    params = {r.range_name: (r.a, r.b) for r in calibration.fit(spark, df, rs, "platt", "apr", "p_hat", "take_up").collect()}
    rows = (df.withColumn("range_name", calibration.range_of("apr", rs))
            .filter(F.col("range_name").isNotNull() & F.col("take_up").isNotNull())
            .select("range_name", "p_hat", "take_up").collect())
    for name, (a, b) in params.items():
        ga = gb = 0.0
        for r in rows:
            if r.range_name != name:
                continue
            p = min(max(r.p_hat, 1e-6), 1 - 1e-6)
            z = math.log(p / (1 - p))
            mu = 1 / (1 + math.exp(-(a + b * z)))
            ga += mu - r.take_up
            gb += (mu - r.take_up) * z
        assert abs(ga) < 1e-6 and abs(gb + b) < 1e-6, (name, ga, gb + b)


def test_platt_one_class_range_falls_back(spark):
    df = spark.createDataFrame([(1, 5.0, 0.3, 1), (2, 5.0, 0.6, 1)], "offer_id long, apr double, p_hat double, take_up int")
    rs = [calibration.Range("low", None, 12.0)]
    r = calibration.fit(spark, df, rs, "platt", "apr", "p_hat", "take_up").collect()[0]
    assert r.b == 1.0 and r.a > 10


def test_ranges_reject_overlaps_and_repeats(spark):
    bad = spark.createDataFrame([("a", None, 12.0), ("b", 10.0, 20.0)], "range_name string, min_apr double, max_apr double")
    with pytest.raises(ValueError):
        calibration.load_ranges(bad)
    dup = spark.createDataFrame([("a", None, 12.0), ("a", 12.0, 20.0)], "range_name string, min_apr double, max_apr double")
    with pytest.raises(ValueError):
        calibration.load_ranges(dup)
    with pytest.raises(ValueError):
        calibration.fit(spark, _two_offers(spark), [], "isotonic", "apr", "p_hat", "take_up")


def test_range_boundaries_are_left_closed(spark):
    rs = [calibration.Range("low", None, 12.0), calibration.Range("mid", 12.0, 20.0)]
    df = spark.createDataFrame([(11.99,), (12.0,), (20.0,), (None,)], "apr double")
    got = [r.r for r in df.select(calibration.range_of("apr", rs).alias("r")).collect()]
    assert got == ["low", "mid", None, None]


def test_takeup_report_mean_scale_matches_rate(spark, sf001):
    rep = oj.takeup_recalibration(spark, sf001).collect()
    assert {r.mode for r in rep} == {"mean_scale", "logit_shift", "platt"}
    for r in rep:
        if r.mode == "mean_scale":
            assert close(r.mean_after, r.take_up_rate, rel=1e-6)


def test_equal_width_edges_end_at_the_maximum(spark):
    from loanlens.operators.binning import EDGES, uniform_edges
    tops = [0.1 + 0.0137 * k for k in range(200)]
    df = spark.createDataFrame([(k, v) for k, top in enumerate(tops) for v in (0.03, top)], "g long, v double")
    edges = {r["g"]: r[EDGES] for r in uniform_edges(df, ["g"], "v", 10).collect()}
    assert all(edges[k][0] == 0.03 and edges[k][10] == top for k, top in enumerate(tops))


def test_recalibrations_keep_their_parameters_and_all_adjusted_offers(spark, sf0001, tmp_path):
    for job, name in ((oj.recalibrate_mean_scale, "k"), (oj.recalibrate_logit_shift, "delta"), (oj.recalibrate_platt, "a")):
        folder = tmp_path / name
        job(spark, sf0001, str(folder))
        params, adjusted = (spark.read.parquet(str(folder / t)) for t in ("params", "adjusted"))
        assert params.filter(F.col(name).isNotNull()).count() == params.count() > 0
        assert adjusted.count() == oj.offers(spark, sf0001).count() and adjusted.filter("p_adj IS NULL AND p_hat IS NOT NULL").count() == 0


def test_later_outcomes_never_change_the_adjustment(spark, sf0001, tmp_path):
    # the same offers, once with all outcomes from the cut on turned round
    turned = tmp_path / "turned"
    later = F.col("offered_at") >= F.lit("2024-01-01").cast("timestamp_ntz")
    oj.offers(spark, sf0001).withColumn("take_up", F.when(later, 1 - F.col("take_up")).otherwise(F.col("take_up"))).write.parquet(f"{turned}/offers.parquet")
    spark.read.parquet(f"{sf0001}/apr_ranges.parquet").write.parquet(f"{turned}/apr_ranges.parquet")
    reports = {}
    for name, folder in (("given", sf0001), ("turned", str(turned))):
        reports[name] = {r["range_name"]: r for r in oj.takeup_out_of_time(spark, folder, str(tmp_path / name)).collect()}
    decided = [{r["offer_id"]: (r["p_adj"], r["y_adj"]) for r in spark.read.parquet(str(tmp_path / name / "decided")).collect()} for name in reports]
    assert decided[0] == decided[1] and len(decided[0]) == sum(r["n"] for r in reports["given"].values()) > 0
    assert sum(flag for _, flag in decided[0].values()) == sum(r["n_flagged"] for r in reports["given"].values())
    for name, r in reports["given"].items():
        assert r["n_labelled"] <= r["n"] and (r["take_up_rate"] is None or close(r["take_up_rate"], 1 - reports["turned"][name]["take_up_rate"]))
