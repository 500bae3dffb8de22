"""Early-warning jobs: reference SQL at sf0.01, worked examples and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.operators import early_warning as ew
from loanlens.operators.rolling import history, reached, trailing
from loanlens.plans import early_warning_jobs as jobs
from tests.conftest import close

ORACLE_JOBS = {
    "statement_ingest": jobs.statement_ingest,
    "loan_month_ingest": jobs.loan_month_ingest,
    "payment_ratios": jobs.payment_ratios,
    "rolling_features": jobs.rolling_features,
    "rolling_mean": jobs.rolling_mean,
    "rolling_sum": jobs.rolling_sum,
    "rolling_min": jobs.rolling_min,
    "rolling_max": jobs.rolling_max,
    "rolling_std": jobs.rolling_std,
    "rolling_any_ge": jobs.rolling_any_ge,
    "trend_feature": jobs.trend_feature,
    "dpd_transitions": jobs.dpd_transitions,
    "revolving_alert_flags": jobs.revolving_alert_flags,
    "revolving_alert_monitor": jobs.revolving_alert_monitor,
    "fixed_term_alert_flags": jobs.fixed_term_alert_flags,
    "fixed_term_alert_monitor": jobs.fixed_term_alert_monitor,
    "fixed_term_watchlist": jobs.fixed_term_watchlist,
    "dpd_ladder": jobs.dpd_ladder,
    "ews_revolving": jobs.ews_revolving,
    "ews_fixed_term": jobs.ews_fixed_term,
    "roll_rates": jobs.roll_rates,
    "vintage_curves": jobs.vintage_curves,
}


def test_approx_monitor_within_tolerance(spark, sf001):
    exact = {r[0]: r for r in jobs.revolving_alert_monitor(spark, sf001).collect()}
    for r in jobs.alert_monitor_approx(spark, sf001).collect():
        e = exact[r[0]]
        assert abs(r.n_accounts - e.n_accounts) <= 0.05 * e.n_accounts
        assert abs(r.n_cards - e.n_cards) <= 0.05 * e.n_cards
        assert r.n_rows == e.n_rows and close(r.alert_rate, e.alert_rate)


def _one_entity(spark, values):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=31 * i), i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k long, d date, i long, x double")


def test_rolling_worked_example(spark):
    df = _one_entity(spark, [1.0, 2.0, 4.0, None, 8.0, 16.0])
    past = history("k", "d", "i")
    of_two = lambda aggregate, value="x": trailing(aggregate, value, 3, past, needed=2)
    out = df.select("i", trailing(F.avg, "x", 3, past).alias("mean_default"), of_two(F.avg).alias("mean"), of_two(F.sum).alias("sum"),
                    of_two(F.min).alias("min"), of_two(F.max).alias("max"), of_two(F.stddev_samp).alias("std"),
                    of_two(F.max, reached("x", 4)).alias("ge4"))
    got = {c: [r[c] for r in out.orderBy("i").collect()] for c in out.columns}
    expected = {
        "mean_default": [None, None, 2.333333, None, None, None],
        "mean": [None, 1.5, 2.333333, 3, 6, 12],
        "sum": [None, 3, 7, 6, 12, 24],
        "min": [None, 1, 1, 2, 4, 8],
        "max": [None, 2, 4, 4, 8, 16],
        "std": [None, 0.707107, 1.527525, 1.414214, 2.828427, 5.656854],
        "ge4": [None, 0, 1, 1, 1, 1],
    }
    for c, vals in expected.items():
        assert all(close(a, b, abs_=1e-6) for a, b in zip(got[c], vals)), (c, got[c])


@pytest.mark.parametrize("needed", [0, 4])
def test_trailing_rejects_impossible_counts(spark, needed):
    with pytest.raises(ValueError):
        trailing(F.sum, "x", 3, history("k", "d"), needed)


def test_later_rows_never_change_earlier_values(spark):
    base = [1.0, 5.0, 2.0, 7.0, 3.0]
    a = _one_entity(spark, base + [100.0])
    b = _one_entity(spark, base + [-50.0])
    spread = trailing(F.stddev_samp, "x", 3, history("k", "d", "i"), needed=2)
    ra, rb = ([r.s for r in df.select("i", spread.alias("s")).orderBy("i").collect()] for df in (a, b))
    assert ra[:5] == rb[:5]


def test_ladder_worked_example(spark):
    # deteriorate four times, hold once, cure four times
    moves = [(1, None)] * 4 + [(0, 0.5)] + [(0, 1.0)] * 4
    rows = [(7, dt.date(2024, 1, 1) + dt.timedelta(days=31 * i), i, m, r) for i, (m, r) in enumerate(moves)]
    df = spark.createDataFrame(rows, "card long, d date, i long, missed int, ratio double")
    out = ew.dpd_ladder(df, entity="card", date_col="d", id_col="i",
                        deteriorates=F.col("missed") == 1,
                        cures=F.coalesce(F.col("ratio") > 0.6, F.lit(False)))
    assert [r.dpd_ladder for r in out.orderBy("i").collect()] == [30, 60, 90, 90, 90, 60, 30, 0, 0]


def test_rolling_plan_has_one_shuffle_per_window_key(spark, sf001):
    plan = jobs.revolving_alert_flags(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(card_id") <= 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def _brute_roll_rates(rows):
    """Roll counts straight from the definition: adjacent months of one card."""
    from collections import Counter
    by_card = {}
    for card, d, sid, bucket, product in rows:
        by_card.setdefault(card, []).append((d, sid, bucket, product))
    counts = Counter()
    for hist in by_card.values():
        hist.sort()
        for (d0, _, b0, _), (d1, _, b1, p1) in zip(hist, hist[1:]):
            if (d1.year * 12 + d1.month) - (d0.year * 12 + d0.month) == 1:
                counts[(p1, b0, b1)] += 1
    out = {}
    for (p, f, t), n in counts.items():
        n_from = sum(v for (pp, ff, _), v in counts.items() if pp == p and ff == f)
        out[(p, f, t)] = (n, n_from, n / n_from)
    return out


def test_roll_rates_against_brute_force(spark):
    from loanlens.functions.columns import clean_label
    from loanlens.operators import vintage
    m = lambda y, mo: dt.date(y, mo, 28)
    rows = [
        (1, m(2024, 1), 10, 0, "Classic"), (1, m(2024, 2), 11, 30, " classic"), (1, m(2024, 3), 12, 60, "CLASSIC"),
        (1, m(2024, 5), 13, 0, "Classic"),  # gap: April missing, so no 60 -> 0 roll
        (1, m(2024, 6), 14, 0, "Classic"),
        (2, m(2024, 1), 20, 0, "Rewards+"), (2, m(2024, 2), 21, 0, "rewards"), (2, m(2024, 3), 22, 30, None),
        (3, m(2024, 2), 30, 90, "Premium"),  # a single statement rolls nowhere
        (4, m(2023, 12), 40, 30, "Premium"), (4, m(2024, 1), 41, 90, "Premium"), (4, m(2024, 2), 42, 90, "Premium"),
    ]
    df = spark.createDataFrame(rows, "card long, d date, sid long, bucket int, product string")
    out = vintage.roll_rates(df.withColumn("product", clean_label("product")), entity="card", date_col="d",
                             bucket_col="bucket", group_cols=["product"], tie_break=["sid"])
    got = {(r.product, r.from_bucket, r.to_bucket): (r.n, r.n_from, r.share) for r in out.collect()}
    clean = [(c, d, s, b, None if p is None else "".join(ch for ch in p.lower() if ch.isalpha()).capitalize())
             for c, d, s, b, p in rows]
    assert got == _brute_roll_rates(clean)
    assert got[("Classic", 0, 30)] == (1, 2, 0.5) and ("Classic", 60, 0) not in got


def test_vintage_curves_against_brute_force(spark):
    from loanlens.operators import vintage
    m = lambda y, mo: dt.date(y, mo, 28)
    rows = [
        (1, m(2024, 1), 0), (1, m(2024, 2), 30), (1, m(2024, 3), 90), (1, m(2024, 4), 90),
        (2, m(2024, 1), 0), (2, m(2024, 3), 0),  # a gap, never defaults
        (3, m(2024, 2), 90),  # defaults in its first month
        (4, m(2024, 2), 0), (4, m(2024, 4), 60),
    ]
    df = spark.createDataFrame(rows, "loan long, d date, dpd int")
    out = vintage.vintage_curves(df, entity="loan", date_col="d", defaulted=F.col("dpd") >= 90)
    rows = out.collect()
    got = {(r.vintage_month, r.months_on_book): (r.n_loans, r.new_defaults, r.cum_defaults, r.cum_default_rate)
           for r in rows}
    assert {r.vintage_month for r in rows if r.left_censored} == {dt.date(2024, 1, 1)}
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == {
        (jan, 0): (2, 0, 0, 0.0), (jan, 1): (2, 0, 0, 0.0), (jan, 2): (2, 1, 1, 0.5), (jan, 3): (2, 0, 1, 0.5),
        (feb, 0): (2, 1, 1, 0.5), (feb, 1): (2, 0, 1, 0.5), (feb, 2): (2, 0, 1, 0.5),
    }
