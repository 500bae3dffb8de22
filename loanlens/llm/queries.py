"""Corpus jobs: each runs one operator over the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_table, tokenizer_file
from loanlens.llm.fingerprint_dedup import near_duplicates
from loanlens.llm.phrase_mining import mine_phrases
from loanlens.llm.quality_classifier import score_quality
from loanlens.llm.quality_rules import judge_quality
from loanlens.llm.repeated_passages import remove_repeated_passages
from loanlens.llm.source_mix import mix_table
from loanlens.llm.subword_sampling import decode_pieces, sample_segmentations
from loanlens.llm.token_files import read_token_files, write_token_files
from loanlens.llm.url_trust import UrlRule, judge_urls
from loanlens.llm.vector_search import nearest_neighbours
from loanlens.session import run_dir

URL_RULES = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
             UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/")]


def adaptive_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    return judge_quality(read_table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by rule, or by the trust its host receives."""
    return judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), "vec_id % 50 = 0")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    return mix_table(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and prediction for every document."""
    scored = score_quality(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again anywhere."""
    found = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def sampled_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    drawn = sample_segmentations(read_table(spark, base_dir, "documents").select("doc_id", "text"), model)
    return decode_pieces(drawn, model).select(
        "doc_id", "sample", F.size("piece_ids").alias("n_pieces"), F.xxhash64("piece_ids").alias("pieces_hash"), "log_prob", "log_inclusion",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words come together most against chance."""
    return mine_phrases(read_table(spark, base_dir, "documents"))


def token_file_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from compressed token files."""
    folder = run_dir(spark, "token_files")
    write_token_files(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2, folder=folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
