"""The corpus pipeline from raw documents to piece ids."""

from __future__ import annotations

import corpus_pipeline
from loanlens.llm.common import read_table


def test_each_text_is_judged_by_itself(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_good_text(spark, docs, sf0001).select("doc_id").collect()}
    everything = {r["doc_id"]: r for r in docs.collect()}
    good, bad = min(kept), min(everything.keys() - kept)
    # made up: a rejected text with the id of an accepted one, and both without any id
    more = [(None, everything[good]["text"]), (None, everything[bad]["text"]), (good, everything[bad]["text"])]
    mixed = docs.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    got = corpus_pipeline.keep_good_text(spark, mixed, sf0001).collect()
    assert [r["text"] for r in got if r["doc_id"] is None] == [everything[good]["text"]]
    assert [r["text"] for r in got if r["doc_id"] == good] == [everything[good]["text"]]


def test_all_stages_run_in_turn(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert "piece_ids" in out.columns and "text" not in out.columns
    assert 0 < out.count() and out.filter("piece_ids IS NULL").count() == 0
