"""Searches share fits between candidates that differ in their number of trees; the loans are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler

from loanlens.operators import modeling
from loanlens.operators.modeling import BoostParams, ForestParams
from tests.conftest import close


@pytest.fixture(scope="module")
def loans(spark):
    pick = random.Random(1)
    rows = [(i % 3, x := pick.random(), z := pick.random(), float(x + z * z + pick.gauss(0, 0.4) > 1)) for i in range(600)]
    return spark.createDataFrame(rows, "cv_fold int, x double, z double, label double").persist()


def _auc(model, rows) -> float:
    return BinaryClassificationEvaluator(numBins=0).evaluate(model.transform(rows))


def test_first_rounds_of_boosting_equal_a_shorter_fit(loans):
    rows = VectorAssembler(inputCols=["x", "z"], outputCol="features").transform(loans)
    long, short = (modeling.boosted(BoostParams(n, 2, 0.1, 0.8, 1.0)).fit(rows) for n in (8, 4))
    part = modeling.first_trees(long, 4)
    assert part.getNumTrees == 4 and part.treeWeights == short.treeWeights
    expected, got = ([tuple(r["probability"]) for r in m.transform(rows).collect()] for m in (short, part))
    assert all(close(a[1], b[1]) for a, b in zip(expected, got))


def test_forest_candidates_are_scored_with_half_the_fits(loans, monkeypatch):
    candidates = [ForestParams(n, depth, 1, "none") for n in (6, 12) for depth in (2, 4)]
    fits = []

    def make(candidate):
        fits.append(candidate)
        return modeling.forest(candidate)

    found = modeling.cross_validate(loans, ["x", "z"], make, candidates)
    assert [c for c, _, _ in found] == candidates
    assert len(fits) == 2 * 3 and {c.num_trees for c in fits} == {12}
    rows = VectorAssembler(inputCols=["x", "z"], outputCol="features").transform(loans)
    for candidate, mean_auc, _ in found:
        direct = [_auc(modeling.forest(candidate).fit(rows.filter(f"cv_fold != {k}")), rows.filter(f"cv_fold = {k}")) for k in range(3)]
        same_trees = candidate.num_trees == 12
        assert close(mean_auc, sum(direct) / 3, rel=1e-9 if same_trees else 0.03)
