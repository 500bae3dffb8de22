"""The 3@12 target and the behaviour scorecard; loan histories and statements written here are made up."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import functions as F

from loanlens.operators import modeling, vintage
from loanlens.plans import early_warning_jobs as ew
from loanlens.plans import sql
from loanlens.sources import tables
from tests.conftest import close, rows_of
from tests.oracle import assert_matches


def test_target_matches_reference_sql(spark, sf001, odd, tmp_path):
    for number, folder in enumerate((sf001, odd)):
        assert_matches(ew.target_3at12(spark, folder, str(tmp_path / str(number))), sql.load("target_3at12"), folder)
    assert spark.read.parquet(str(tmp_path / "0" / "target")).count() > 0


def test_target_of_histories_with_gaps(spark):
    day = lambda m: datetime.date(2023 + (m - 1) // 12, (m - 1) % 12 + 1, 28)
    history = {1: [(1, 0), (2, 90)],             # already there in the first month: may be older
               2: [(2, 0), (13, 90), (14, 0)],   # month 12 counts, the months between have no record
               3: [(2, 30), (14, 90)],           # month 13 is too late
               4: [(2, 0), (3, 60)],             # stops early, but the table goes on
               5: [(10, 0), (10, 90), (11, 0)],  # two records in a month
               6: [(10, 0), (18, 30)]}           # not yet 12 months on book
    panel = spark.createDataFrame([(loan, day(m), dpd) for loan, h in history.items() for m, dpd in h], "loan long, at date, dpd int")
    out = vintage.delinquency_target(panel, entity="loan", date_col="at", dpd_col="dpd")
    assert rows_of(out) == [
        (1, datetime.date(2023, 1, 1), 1, 90, 2, None), (2, datetime.date(2023, 2, 1), 0, 90, 12, 1), (3, datetime.date(2023, 2, 1), 0, 30, 13, 0),
        (4, datetime.date(2023, 2, 1), 0, 60, None, 0), (5, datetime.date(2023, 10, 1), 0, 90, 1, 1), (6, datetime.date(2023, 10, 1), 0, 30, None, None)]


def _optimum(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients that minimise summed log-loss plus half their squared norm, by Newton's method."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ w)
    return w


def test_scorecard_is_fitted_on_past_statements_alone(spark, sf0001, tmp_path):
    metrics = ew.behaviour_scorecard(spark, sf0001, str(tmp_path / "a"))
    assert metrics.columns == ["fold", "n", "n_pos", "auc", "gini", "ks", "alert_auc"]
    scored = spark.read.parquet(str(tmp_path / "a" / "scored"))
    assert scored.count() == ew.revolving_alert_flags(spark, sf0001).count() and scored.filter("default_proba IS NULL").count() == 0
    assert scored.filter("fold IS NULL").count() > 0
    train = scored.filter("fold = 'train'").select(*ew.ew.REVOLVING_FEATURES, "default_next_3m").toPandas()
    coefficients = spark.read.parquet(str(tmp_path / "a" / "coefficients"))
    fitted = dict(map(tuple, coefficients.collect()))
    best = _optimum(train.iloc[:, :-1].to_numpy(float), train.iloc[:, -1].to_numpy(float))
    assert np.allclose([fitted[c] for c in ["intercept", *ew.ew.REVOLVING_FEATURES]], best, atol=1e-3)
    for r in metrics.collect():
        rows = scored.filter(F.col("fold") == r["fold"]).toPandas()
        bad, good = (rows[rows["default_next_3m"] == y] for y in (1, 0))
        gap = lambda c: (np.sign(bad[c].to_numpy()[:, None] - good[c].to_numpy()).mean() + 1) / 2
        assert (r["n"], r["n_pos"]) == (len(rows), len(bad))
        assert close(r["auc"], gap("default_proba")) and close(r["alert_auc"], gap("alert"))
    # other outcomes after the cut leave the model as it is
    changed = tables.read_table(spark, sf0001, "card_statements").withColumn(
        "default_next_3m", F.when(F.col("statement_date") > "2023-12-31", 1 - F.col("default_next_3m")).otherwise(F.col("default_next_3m")))
    changed.write.parquet(str(tmp_path / "card_statements.parquet"))
    ew.behaviour_scorecard(spark, str(tmp_path), str(tmp_path / "b"))
    again = dict(map(tuple, spark.read.parquet(str(tmp_path / "b" / "coefficients")).collect()))
    assert all(close(fitted[c], again[c], 1e-6, 1e-6) for c in fitted)


def test_classes_share_the_rounded_test_size(spark):
    for sizes, expected in (((12, 12), 5), ((13, 4), 3), ((7, 1), 2), ((40, 10), 10)):
        rows = spark.createDataFrame([(i, int(i >= sizes[0])) for i in range(sum(sizes))], "id long, y int")
        test = rows_of(modeling.stratified_split(rows, "id", "y").filter("fold = 'test'").groupBy("y").count())
        assert sum(n for _, n in test) == expected
        assert all(abs(n - sizes[y] * 0.2) < 1 for y, n in test)
