"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import materialized, remove_own_dir, run_dir, shared_dir

#: A word is a run of characters other than ASCII space and the controls tab to carriage return,
#: which is also how ``bytes.split()`` cuts.
WORD = r"[^\x20\x09-\x0D]+"
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Plans made inside remove their shuffle files as soon as they have run."""
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's checkpoint folder and read from there.

    Everything after it survives lost executors without running the plan
    behind it again, so the shuffle files of that plan are removed at once. A session without a checkpoint folder is an error.
    """
    shared_dir(df.sparkSession)
    with _shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a new plan, as each keeps the setting it was made with


class WorkTables:
    """Tables that one run of a job writes for its own later steps and removes once those are done.

    They cut the lineage like ``cut_lineage``, but take less room, and none for longer than needed.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder = spark, run_dir(spark, name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df``, written once as the table ``name`` and read from there."""
        with _shuffles_dropped(self.spark):
            return materialized(df.select("*"), self.folder, name)

    def remove(self, *names: str) -> None:
        """Remove tables that no later step reads."""
        for name in names:
            remove_own_dir(self.spark, os.path.join(self.folder, name))


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def slices(sizes: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch whose sizes add up to about ``limit``; a larger row may stand alone."""
    if len(sizes):
        edges = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
        yield from zip([0, *edges.tolist()], [*edges.tolist(), len(sizes)])


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each pair of first and size, one after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
