"""The curated store keeps one whole state through changed settings, stops and empty batches. All statements are made up."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from loanlens.sources import ingest, tables
from loanlens.operators import early_warning as ew
from tests.conftest import rows_of


def _statement(number: int, month: int = 1, version: int = 1, card: int = 1, **values) -> tuple:
    row = {"statement_id": number, "account_id": 1, "card_id": card, "statement_date": datetime.date(2024, month, 28), "credit_limit": 1000.0,
           "balance": 100.0 * version, "min_due": 10.0, "paid_amount": 10.0, "missed_payment": 0, "dpd_bucket": 0,
           "loaded_at": datetime.datetime(2024, month, 28, version), "source_file": "f"} | values
    return tuple(row.get(f.name) for f in tables.CARD_STATEMENTS.fields)


def _frame(spark, rows):
    return spark.createDataFrame(rows, tables.CARD_STATEMENTS)


def _balances(store) -> list[tuple]:
    return rows_of(store.curated().select("statement_id", "balance"))


def test_credit_balances_are_valid_and_broken_rows_are_set_aside(spark, tmp_path):
    store = ingest.CuratedStore(spark, str(tmp_path), ingest.statement_feed())
    store.merge(_frame(spark, [_statement(1, balance=-50.0), _statement(2, min_due=-1.0), _statement(3, dpd_bucket=45),
                               _statement(4, missed_payment=None), _statement(5, credit_limit=-1.0), _statement(6, default_next_3m=2)]))
    assert _balances(store) == [(1, -50.0)]
    assert rows_of(store.quarantine().select("statement_id", "failed_rule")) == [
        (2, "negative_min_due"), (3, "dpd_bucket_unknown"), (4, "missed_payment_not_0_1"), (5, "negative_credit_limit"), (6, "label_not_0_1")]


def test_merges_keep_the_bucket_count_when_settings_change(spark, tmp_path):
    first, later = [_statement(i) for i in range(40)], [_statement(i, version=2) for i in range(0, 60, 3)]
    ingest.CuratedStore(spark, str(tmp_path), ingest.statement_feed(), n_buckets=4).merge(_frame(spark, first))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        store = ingest.CuratedStore(spark, str(tmp_path), ingest.statement_feed())
        store.merge(_frame(spark, later))
        store.merge(_frame(spark, first))  # old versions again change nothing
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert store.table.n_buckets == 4
    assert _balances(store) == sorted([(i, 100.0) for i in range(40) if i % 3] + [(i, 200.0) for i in range(0, 60, 3)])


def test_latest_versions_lie_by_bucket_after_one_shuffle(spark, tmp_path):
    store = ingest.CuratedStore(spark, str(tmp_path), ingest.statement_feed())
    rows = store.table.by_bucket(ingest.curate(_frame(spark, [_statement(i % 50, version=1 + i // 50) for i in range(200)]), store.feed), store.table.n_buckets)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = [tuple(r) for r in rows.select("_bucket_no", F.spark_partition_id(), "statement_id", "balance").collect()]
    assert len({r[0] for r in found}) == len({r[:2] for r in found}) > 1  # each bucket is in one task
    assert sorted(r[2:] for r in found) == [(i, 400.0) for i in range(50)]


def test_tables_of_earlier_releases_keep_their_buckets(spark, tmp_path):
    store = ingest.CuratedStore(spark, str(tmp_path), ingest.statement_feed(), n_buckets=5)
    store.table._wanted_hash = "xxhash64"
    store.merge(_frame(spark, [_statement(i) for i in range(30)]))
    manifest = tmp_path / "manifests" / "000000001.json"
    (tmp_path / "manifests" / ".000000001.json.crc").unlink(missing_ok=True)
    manifest.write_text(json.dumps({k: v for k, v in json.loads(manifest.read_text()).items() if k != "hashed_by"}))
    later = ingest.CuratedStore(spark, str(tmp_path), ingest.statement_feed())
    batch = _frame(spark, [_statement(i, version=2) for i in range(0, 40, 2)])
    assert later.merge(batch) == later.table.buckets_of(batch)
    assert rows_of(later.table.read([3]).select("statement_id").distinct()) == rows_of(
        spark.range(40).where("pmod(xxhash64(id), 5) = 3 and (id < 30 or id % 2 = 0)"))
    assert _balances(later) == sorted([(i, 100.0) for i in range(1, 30, 2)] + [(i, 200.0) for i in range(0, 40, 2)])


def test_a_stop_before_publishing_keeps_the_old_state(spark, tmp_path, monkeypatch):
    store = ingest.CuratedStore(spark, str(tmp_path), ingest.statement_feed(), n_buckets=3)
    store.merge(_frame(spark, [_statement(i) for i in range(9)]))
    monkeypatch.setattr(store.table, "_publish", lambda manifest: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        store.merge(_frame(spark, [_statement(i, version=2) for i in range(12)]))
    monkeypatch.undo()
    assert _balances(store) == [(i, 100.0) for i in range(9)]
    for _ in range(4):  # files of earlier states go, those in use stay
        store.merge(_frame(spark, [_statement(i, version=2) for i in range(12)]))
    assert _balances(store) == [(i, 200.0) for i in range(12)]


def test_empty_batches_change_nothing(spark, tmp_path):
    store = ingest.CuratedStore(spark, str(tmp_path), ingest.statement_feed())
    store.merge(_frame(spark, []))
    assert _balances(store) == []
    store.merge(_frame(spark, [_statement(1)]))
    store.merge(_frame(spark, []))
    assert _balances(store) == [(1, 100.0)]


def test_many_small_merges_write_in_proportion_to_their_rows(spark, tmp_path, monkeypatch):
    store = ingest.CuratedStore(spark, str(tmp_path), ingest.statement_feed(), n_buckets=1)
    written, original = [], store.table._write
    monkeypatch.setattr(store.table, "_write", lambda rows, n: written.append(rows.count()) or original(rows, n))
    for i in range(12):
        store.merge(_frame(spark, [_statement(100 * i + j) for j in range(100)] + [_statement(0, version=i + 2)]))
    assert sum(written) <= 4 * 12 * 101  # rewriting everything each time takes 7800
    assert _balances(store) == [(0, 1300.0)] + [(100 * i + j, 100.0) for i in range(12) for j in range(100) if i or j]
