"""Nearest neighbours by cosine with cross-polytope hashing.

Each table rotates all vectors by random signs and Hadamard transforms, and files a vector
under the signed axis nearest to it. A query looks under its several nearest axes in
each table, and what it finds there is ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import cut_lineage

#: Vectors and queries that one task compares at a time.
CELL_VECTORS, CELL_QUERIES = 16_384, 4_096


def rotate(x: np.ndarray, table: int, seed: int = 5) -> np.ndarray:
    """Three rounds of random signs and a fast Walsh-Hadamard transform; rows have a power of two of entries."""
    rng = np.random.default_rng([seed, table])
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], x.shape[1])
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
            half *= 2
    return x


def nearest_axes(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes per row, nearest first."""
    turned = rotate(x, table)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width, in double precision; shorter vectors are filled up with zeros."""
    if len(vectors) and all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _spread(keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """A part for every key, even ones for keys of any pattern."""
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(33)).astype(np.int64) % np.maximum(parts, 1)


def _buckets(x: np.ndarray, tables: int, probes: int) -> Iterator[np.ndarray]:
    """Per table, the buckets of each row; without tables all rows share one."""
    if not tables:
        yield np.zeros((len(x), 1), np.int64)
    for table in range(tables):
        yield nearest_axes(x, table, probes) + table * 2 * x.shape[1]


def _cells(tables: int, probes: int, width: int, of_queries: bool, sizes: dict[tuple[bool, int], int] | None):
    """Rows of (cell, key, vector). Without ``sizes`` only the bucket numbers, to count them."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            for buckets in _buckets(_matrix(batch["vector"], width), tables, probes if of_queries else 1):
                row, bucket = np.repeat(np.arange(len(batch)), buckets.shape[1]), buckets.ravel()
                if sizes is None:
                    found, n = np.unique(bucket, return_counts=True)
                    yield pd.DataFrame({"bucket": found, "n": n})
                    continue
                tiles = lambda queries, most: np.array([-(-sizes.get((queries, b), 0) // most) for b in bucket])
                own, other = tiles(of_queries, CELL_QUERIES if of_queries else CELL_VECTORS), tiles(not of_queries, CELL_VECTORS if of_queries else CELL_QUERIES)
                mine = _spread(batch["key"].to_numpy()[row], own)
                again = np.repeat(np.arange(len(row)), other)  # nothing where the other side is empty
                theirs = np.arange(len(again)) - np.repeat(np.cumsum(other) - other, other)
                a, b = (mine[again], theirs) if of_queries else (theirs, mine[again])
                yield pd.DataFrame({"cell": (bucket[again] << 40) | (a << 20) | b, "key": batch["key"].to_numpy()[row[again]],
                                    "vector": batch["vector"].to_numpy()[row[again]]})
    return rows


def _ranked(width: int, k: int):
    """The ``k`` + 1 vectors of a cell nearest to each query in it, by exact cosine."""
    def ranked(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_key": [], "key": [], "score": []})
        held = held.sort_values("key", ignore_index=True)
        x, found = _matrix(held["vector"], width), []
        norms = np.sqrt((x * x).sum(axis=1))
        for at in range(0, len(asked), 256):
            part = asked.iloc[at:at + 256]
            q = _matrix(part["vector"], width)
            lengths = np.sqrt((q * q).sum(axis=1))
            near = np.argsort(-np.round(q @ x.T / norms / lengths[:, None], 12), axis=1, kind="stable")[:, :k + 1]
            row = np.repeat(np.arange(len(q)), near.shape[1])
            col = near.ravel()
            score = (q[row] * x[col]).sum(axis=1) / (lengths[row] * norms[col])
            found.append(pd.DataFrame({"query_key": part["key"].to_numpy()[row], "key": held["key"].to_numpy()[col], "score": score}))
        return pd.concat(found)
    return ranked


def _search(questions: DataFrame, things: DataFrame, width: int, k: int, tables: int, probes: int) -> DataFrame:
    """``(query_key, key, score)`` of the nearest of ``things`` that share a bucket with a question, ``k`` + 1 or more where there are."""
    count = lambda df, queries: {(queries, r["bucket"]): r["n"] for r in df.mapInPandas(
        _cells(tables, probes, width, queries, None), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    sizes = count(things, False) | count(questions, True)  # tables x axes numbers for any input
    dealt = lambda df, queries: df.mapInPandas(_cells(tables, probes, width, queries, sizes), "cell long, key long, vector array<double>")
    return (dealt(questions, True).groupBy("cell").cogroup(dealt(things, False).groupBy("cell"))
            .applyInPandas(_ranked(width, k), "query_key long, key long, score double"))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 5, tables: int = 8, probes: int = 16) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of each query row by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on its columns. All other rows
    are candidates. Ties go to the smaller vec_id, ranks start at 1. Vectors that are null, empty or zero, or
    hold null or non-finite components take no part, nor do rows with a null vec_id. Equal vectors are compared once.
    A query has fewer than ``k`` results only where there are fewer candidates. An empty table gives an empty result.
    """
    entries = F.col("embedding").cast("array<double>")
    sound = (~F.exists(entries, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))) & F.exists(entries, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long"), entries.alias("vector"), F.expr(is_query).alias("asks"))
    # of equal vectors only the k + 1 smallest ids can be among anyone's nearest
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    first = rows.select("vec_id", "vector").withColumn("place", F.row_number().over(by_vector)).where(F.col("place") <= k + 1)
    classes = cut_lineage(first.groupBy("vector").agg(F.min("vec_id").alias("key"), F.array_sort(F.collect_list("vec_id")).alias("ids")))
    asking = cut_lineage(rows.where("asks").join(classes.select("vector", "key"), "vector").select("vec_id", "key"))
    questions = cut_lineage(classes.join(asking.select("key").distinct(), "key", "left_semi").select("key", "vector"))
    longest = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    width = 1 << max(longest - 1, 0).bit_length()
    things = classes.select("key", "vector")

    near = cut_lineage(_search(questions, things, width, k, tables, probes).groupBy("query_key", "key").agg(F.max("score").alias("score")))
    # few vectors may share a bucket with a query: one with too few results is compared with all, in blocks
    filled = near.groupBy("query_key").agg(F.count("*").alias("n")).where(F.col("n") > k)
    short = cut_lineage(questions.join(filled, F.col("key") == F.col("query_key"), "left_anti"))
    if not short.isEmpty():
        near = near.join(short, near.query_key == short.key, "left_anti").unionAll(_search(short, things, width, k, 0, 1))
    best = Window.partitionBy("query_key").orderBy(F.desc("score"), "key")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")
    answers = near.join(classes.select("key", "ids"), "key").select("query_key", "score", F.explode("ids").alias("found_id"))
    by_score = Window.partitionBy("query_key").orderBy(F.desc("score"), "found_id")
    answers = answers.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k + 1)
    own = Window.partitionBy("vec_id").orderBy("place")
    return (asking.join(answers, F.col("key") == F.col("query_key")).where("vec_id != found_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select(F.col("vec_id").alias("query_id"), "rank", F.col("found_id").alias("vec_id"), "score"))
