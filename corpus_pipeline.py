"""Corpus pipeline: from raw documents to token ids, one written table per stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that its predecessor kept
and the folder of the tables, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_table, tokenizer_file
from loanlens.llm.fingerprint_dedup import near_duplicates
from loanlens.llm.line_dedup import drop_repeated_lines
from loanlens.llm.quality_classifier import score_quality
from loanlens.llm.source_mix import mixed_documents
from loanlens.llm.subword_sampling import sample_segmentations
from loanlens.session import materialized, run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts.

    A score depends on the text alone, so each row is judged by its own text, whatever rows share its id or have none. Null and
    empty texts are judged too; an empty table stays empty.
    """
    key = F.xxhash64("text")
    scored = score_quality(docs.select("doc_id", key.alias("text_key"), "text"), read_table(spark, sf_dir, "labels"))
    rejected = scored.where("predicted = 0").select("text_key").distinct()
    return docs.join(rejected, key == F.col("text_key"), "left_anti")


def drop_seen_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat a similar line of an earlier one."""
    return drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every near-duplicate group; rows without an id stay.

    Groups go by id and text together, so different texts that share an id are documents of their own.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id").distinct()
    ids = docs.where("doc_id IS NOT NULL").select(key.alias("key"), "doc_id").distinct()
    first = groups.join(ids, "key").groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    kept = docs.where("doc_id IS NOT NULL").withColumn("key", key).join(first, "key", "left_semi").dropDuplicates(["key"])
    return kept.select(*docs.columns).unionAll(docs.where("doc_id IS NULL"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One sampled segmentation of every document in the mix, as piece ids."""
    drawn = sample_segmentations(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("piece_bpe_32k.model"), samples=1)
    return drawn.drop("text", "sample", "log_inclusion")


STAGES = [("quality classifier", keep_good_text), ("line dedup", drop_seen_lines), ("near-duplicates", one_of_each_group),
          ("source mix", mix_sources), ("subword encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; each result is written to the shared folder and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialized(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
