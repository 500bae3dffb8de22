"""Attaching a one-row aggregate to every row without a join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.operators.cumulative import attach_row, join_null_safe


def test_one_row_is_attached_to_every_row(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 5.0)], "k int, x double")
    totals = df.agg(F.sum("x").alias("total"), F.count(F.lit(1)).alias("n"))
    out = sorted(tuple(r) for r in attach_row(df, totals).collect())
    assert out == [(1, 2.0, 7.0, 3), (2, None, 7.0, 3), (3, 5.0, 7.0, 3)]
    plan = attach_row(df, totals)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_empty_row_gives_nulls_and_keyless_join_uses_it(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    empty = df.filter("k > 5").groupBy("k").agg(F.count(F.lit(1)).alias("n")).select("n")
    assert [r.n for r in attach_row(df, empty).collect()] == [None, None]
    one = df.agg(F.max("k").alias("top"))
    assert sorted(tuple(r) for r in join_null_safe(df, one, [], "left").collect()) == [(1, 2), (2, 2)]


def test_more_than_one_row_is_an_error(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    with pytest.raises(Exception):
        attach_row(df, df.select(F.col("k").alias("other"))).collect()
