"""Comparisons with a stored profile equal those with the baseline's rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from loanlens.operators import drift, profiles
from loanlens.plans import loan_book_reports as lb
from tests.conftest import close, rows_of

TEXTS = ["segment", "channel", "region_code", "employment"]
NUMBERS = ["exposure", "apr", "bureau_score", "dti", "income", "age_months", "inquiries_6m", "delinquencies_24m", "revolving_util",
           "champion_score", "challenger_score"]


def test_portfolio_drift_equals_comparisons_of_rows(spark, sf0001):
    got = {(r["dataset_split"], r["bin_type"], r["feature"]): r for r in lb.portfolio_drift(spark, sf0001).collect()}
    assert len(got) == 2 * 2 * len(TEXTS + NUMBERS)
    book = lb.loan_book(spark, sf0001)
    for split in ("test", "immature"):
        sides = book.filter(F.col("dataset_split").isin("train", split)).withColumn(
            "side", F.when(F.col("dataset_split") == "train", drift.BASE).otherwise(drift.CUR))
        numeric, text = drift.long_numeric(sides, "side", NUMBERS), drift.long_categorical(sides, "side", TEXTS)
        report = {r["feature"]: r for r in drift.psi_report(numeric, text).collect()}
        width = {r["feature"]: r["psi"] for r in drift.total_psi(drift.equal_width_psi(numeric)[0]).collect()}
        sizes = {r["feature"]: r for r in drift.side_totals(numeric.unionByName(text)).collect()}
        for feature in TEXTS + NUMBERS:
            quantile, bins = (got[split, t, feature] for t in profiles.BIN_TYPES)
            if feature not in report:  # not scored before the test loans
                assert feature == "challenger_score" and quantile["psi"] is None
                continue
            kind = report[feature]["kind"]
            assert quantile["kind"] == bins["kind"] == kind and quantile["flag"] == report[feature]["flag"]
            assert close(quantile["psi"], report[feature]["psi"])
            assert close(bins["psi"], width[feature] if kind == "numeric" else report[feature]["psi"])
            assert (bins["n_base"], bins["n_cur"]) == (sizes[feature]["base_total"], sizes[feature]["cur_total"])


def test_excluding_a_column_changes_no_other_row(spark, odd):
    everything = rows_of(lb.portfolio_drift(spark, odd))
    fewer = rows_of(lb.portfolio_drift(spark, odd, exclude=("loan_id", "written_date", "dataset_split", "bad_flag", "income"), bin_types=("bins",)))
    assert fewer == [r for r in everything if r[2] != "income" and r[1] == "bins"] and len(fewer) < len(everything) / 2


def test_profile_of_made_up_rows(spark, tmp_path):
    base = spark.createDataFrame([(float(i), "a" if i < 5 else "b", None) for i in range(10)], "x double, t string, e double")
    profiles.write_profile(base, ["x", "t", "e"], str(tmp_path), n_bins=2)
    later = spark.createDataFrame([("p", 1.0, "a", 1.0), ("p", 8.0, "c", None), ("p", 99.0, None, None), ("p", math.nan, "a", 1.0), ("q", None, None, 2.0)],
                                  "g string, x double, t string, e double")
    got = {(r["g"], r["feature"]): r for r in profiles.compare_with_profile(later, str(tmp_path), "g", bin_types=("bins",)).collect()}
    part = lambda b, c: (b - c) * math.log(b / c)
    assert close(got["p", "x"]["psi"], 2 * part(1 / 2, 1 / 3)) and got["p", "x"]["n_cur"] == 3
    assert close(got["p", "t"]["psi"], part(1 / 2, 2 / 3) + part(1 / 2, 1e-6) + part(1e-6, 1 / 3))
    assert [got[k]["psi"] for k in (("p", "e"), ("q", "x"), ("q", "t"))] == [None] * 3 and got["q", "x"]["n_cur"] == 0
