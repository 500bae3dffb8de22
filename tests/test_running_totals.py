"""Running totals and row numbers are exact whatever the number of partitions; the rows are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from loanlens.operators.cumulative import number_rows, running_totals
from tests.conftest import rows_of


@pytest.fixture(params=[1, 3, 300])
def partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _rows() -> list[tuple]:
    pick = random.Random(2)  # one group holds most rows, and one value a third of them
    return [(pick.choice(["a", "a", "a", "b", None]), pick.choice([0.5, pick.random() * 1e6 - 5e5, float("inf")]), i, i % 7) for i in range(600)]


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals(spark, partitions, descending):
    groups = defaultdict(list)
    for row in _rows():
        groups[row[0]].append(row)
    expected = []
    for rows in groups.values():
        rows.sort(key=lambda r: r[1:3], reverse=descending)
        expected += [(r[2], total, sum(x[3] for x in rows)) for r, total in zip(rows, accumulate(r[3] for r in rows))]
    df = spark.createDataFrame(_rows(), "g string, x double, id long, n long")
    got = running_totals(df, ["g"], ["x", "id"], {"n": F.col("n")}, descending=descending)
    assert rows_of(got.select("id", "n_cum", "n_total")) == sorted(expected)


def test_row_numbers(spark, partitions, tmp_path):
    expected = []
    for group in ("a", "b", None):
        ids = [r[2] for r in sorted((r for r in _rows() if r[0] == group), key=lambda r: r[1:3])]
        expected += [(i, place, len(ids)) for place, i in enumerate(ids)]
    df = spark.createDataFrame(_rows(), "g string, x double, id long, n long")
    assert rows_of(number_rows(df, ["g"], ["x", "id"], str(tmp_path)).select("id", "row_no", "group_rows")) == sorted(expected)
