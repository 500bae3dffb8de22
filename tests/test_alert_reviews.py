"""Reviews of the early-warning alerts: reference SQL, and every run replayed on its own."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from loanlens.plans import alert_reviews as reviews


def test_episodes_worked_example(spark):
    alerts = [(1, 0), (1, 30), (0, 0), (1, 30), (1, 60), (1, 90), (1, 90)]
    rows = [(7, dt.date(2024, 1 + i, 28), i, a, d) for i, (a, d) in enumerate(alerts)]
    flags = spark.createDataFrame(rows, "card_id long, statement_date date, statement_id long, alert int, dpd_bucket int")
    got = [tuple(r) for r in reviews.alert_episodes(flags).orderBy("episode").collect()]
    day = lambda month: dt.date(2024, month, 28)
    assert got == [(7, 1, day(1), day(2), 2, 1, 0, None, None), (7, 2, day(4), day(7), 4, 0, 1, day(6), 2)]
