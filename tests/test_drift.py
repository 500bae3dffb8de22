"""Drift monitoring: worked examples, laws and reference SQL."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from loanlens.operators import drift
from loanlens.plans import monitoring_jobs as mj
from loanlens.plans import sql
from tests.conftest import close, rows_of
from tests.oracle import assert_matches

ORACLE_JOBS = {
    "psi_categorical": mj.psi_categorical,
    "live_performance": mj.live_performance,
    "load_periods": mj.load_periods,
}


@pytest.mark.parametrize("name", sorted(ORACLE_JOBS))
def test_matches_reference_sql(spark, sf001, name):
    assert_matches(ORACLE_JOBS[name](spark, sf001), sql.load(name), sf001)


def _long(spark, base, cur, kind="double"):
    rows = [("baseline", "x", v) for v in base] + [("current", "x", v) for v in cur]
    return spark.createDataFrame(rows, f"side string, feature string, value {kind}")


def _psi(df):
    return df.groupBy("feature").agg(F.sum("contribution").alias("psi")).collect()[0].psi


def test_categorical_examples(spark):
    assert close(_psi(drift.psi_by_category(_long(spark, list("aabb"), list("abbb"), "string"))), 0.274653, abs_=1e-6)
    assert close(_psi(drift.psi_by_category(_long(spark, list("aabb"), list("aabc"), "string"))), 3.280578, abs_=1e-6)


def test_out_of_range_current_values_stay_in_the_total(spark):
    long = _long(spark, [float(v) for v in range(1, 9)], [2.0, 6.0, 9.0, 10.0])
    contrib, edges = drift.quantile_psi(long, 2)
    assert close(_psi(contrib), 0.346574, abs_=1e-6)
    assert drift.out_of_range(long, edges).collect()[0].n_out_of_range == 2


def test_own_range_psi_misses_a_pure_shift(spark):
    long = _long(spark, [float(v) for v in range(1, 9)], [float(v) for v in range(101, 109)])
    assert close(drift.own_range_psi(long, 2).collect()[0].psi, 0.0)


def test_psi_of_a_table_with_itself_is_zero(spark, sf001):
    apps = mj.applications(spark, sf001).filter(F.col("cohort") == "baseline")
    both = apps.unionByName(apps.withColumn("cohort", F.lit("current")))
    long = drift.long_numeric(both, "cohort", mj.NUMERIC)
    contrib, _ = drift.quantile_psi(long)
    assert all(abs(r.psi) < 1e-12 for r in drift.total_psi(contrib).collect())
    ks = drift.ks_test(long).collect()
    assert all(r.statistic == 0 and r.p_value == 1.0 for r in ks)


def test_chi_square_with_yates(spark):
    rows = [("baseline", "f", "a")] * 30 + [("baseline", "f", "b")] * 10 + [("current", "f", "a")] * 10 + \
        [("current", "f", "b")] * 30
    out = drift.chi_square_test(spark.createDataFrame(rows, "side string, feature string, value string")).collect()[0]
    assert close(out.statistic, 18.05, abs_=1e-9) and out.dof == 1
    assert close(out.p_value, 2.1518e-5, rel=1e-3)


def test_bin_counts_sum_to_non_null_count(spark, sf001):
    contrib = mj.psi_quantile(spark, sf001)
    long = mj._numeric_long(spark, sf001)
    base = {r.feature: r["count"] for r in long.filter(F.col("side") == "baseline").groupBy("feature").count().collect()}
    for r in contrib.groupBy("feature").agg(F.sum("base_count").alias("s")).collect():
        assert r.s == base[r.feature]


def test_report_ranks_every_feature(spark, sf001):
    rep = mj.psi_report(spark, sf001).collect()
    assert sorted(r.rank for r in rep) == list(range(1, len(rep) + 1))
    assert {r.feature for r in rep} == set(mj.NUMERIC + mj.CATEGORICAL)


def test_monitoring_run_from_written_periods_equals_the_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = rows_of(mj.monitoring_report(spark, sf001, out))
    direct = rows_of(mj.monitoring_report(spark, sf001))
    assert len(written) == len(direct)
    for w, d in zip(written, direct):
        assert w[:3] == d[:3] and w[4] == d[4] and close(w[3], d[3])


def test_histogram_input_matches_row_input(spark):
    # repeated values, a value only one side has and unequal side sizes
    base = [1.0, 1.0, 2.0, 3.0, 3.0, 3.0, 7.5, 10.0, 10.0, -4.0, 5.0, 6.0]
    cur = [1.0, 2.0, 2.0, 2.0, 9.0, 11.0, 11.0, -4.0, 0.5]
    long = _long(spark, base, cur)
    hist = drift.histogram(long)
    assert hist.count() < long.count()
    ops = [drift.ks_test, drift.chi_square_test, lambda d: drift.psi_report(d, None),
           lambda d: drift.quantile_psi(d)[0], lambda d: drift.equal_width_psi(d)[0], drift.own_range_psi,
           drift.psi_by_category, drift.side_totals]
    for op in ops:
        a, b = rows_of(op(long)), rows_of(op(hist))
        assert len(a) == len(b)
        for ra, rb in zip(a, b):
            assert all(close(x, y, 1e-12, 1e-12) for x, y in zip(ra, rb)), (ra, rb)
    with pytest.raises(ValueError):
        drift.quantile_psi(hist, approx=True)
