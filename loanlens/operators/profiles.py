"""Stored profiles of a baseline population, for comparing any number of later populations with it.

A profile is written once. It keeps how often each value of each column occurred, which is enough to merge profiles by adding
counts, and from that the bin edges and the rows per bin. A comparison reads only these small tables and the later rows, whose values it
turns into bins while scanning, so no row is joined or shuffled by column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import finite
from loanlens.operators import binning
from loanlens.operators.drift import flag, psi_term
from loanlens.session import materialized

BIN_TYPES = ("quantile", "bins")
_OUTSIDE = "outside"


def _is_number(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.NumericType)


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``feature``, ``value`` or ``category``, and ``n``: how often each finite number or text occurs."""
    none = F.lit(None)
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), (finite(c) if _is_number(df, c) else none.cast("double")).alias("value"),
                               (none if _is_number(df, c) else F.col(c)).cast("string").alias("category")) for c in columns])
    long = df.select(F.inline(cells)).filter("value IS NOT NULL OR category IS NOT NULL")
    return long.groupBy("feature", "value", "category").agg(F.count(F.lit(1)).alias("n"))


def write_profile(df: DataFrame, columns: list[str], path: str, n_bins: int = 10, few_values: int = 5) -> None:
    """Profile ``columns`` of a baseline into ``path``, reading its rows once.

    A number with at most ``few_values`` distinct values is treated as a category. Tables: ``values`` (see ``value_counts``),
    ``features`` (``kind`` and non-null rows), ``edges`` and ``counts`` per bin type.
    """
    spark = df.sparkSession
    values = materialized(value_counts(df, columns), path, "values")
    listed = spark.createDataFrame([(c, _is_number(df, c)) for c in columns], "feature string, is_number boolean")
    seen = values.groupBy("feature").agg(F.sum("n").alias("n"), F.count("value").alias("distinct"))
    numeric = F.col("is_number") & (F.coalesce("distinct", F.lit(0)) > few_values)
    features = materialized(listed.join(seen, "feature", "left").select(
        "feature", F.when(numeric, "numeric").otherwise("categorical").alias("kind"), F.coalesce("n", F.lit(0)).alias("n_base")), path, "features")
    kinds = F.broadcast(features.select("feature", "kind"))  # one row per column
    numbers = values.join(kinds, "feature").filter("kind = 'numeric'")
    edges = binning.quantile_edges(numbers, ["feature"], "value", n_bins, weight="n").withColumn("bin_type", F.lit("quantile"))
    edges = materialized(edges.unionByName(binning.uniform_edges(numbers, ["feature"], "value", n_bins).withColumn("bin_type", F.lit("bins"))), path, "edges")
    binned = numbers.join(F.broadcast(edges), "feature").select("bin_type", "feature", binning.bin_index("value").cast("string").alias("bin"), "n")
    types = F.explode(F.array(*map(F.lit, BIN_TYPES))).alias("bin_type")
    texts = values.join(kinds, "feature").filter("kind = 'categorical'").select(
        types, "feature", F.coalesce("category", F.col("value").cast("string")).alias("bin"), "n")
    materialized(binned.unionByName(texts).groupBy("bin_type", "feature", "bin").agg(F.sum("n").alias("n")), path, "counts")


def compare_with_profile(df: DataFrame, path: str, by: str, columns: list[str] | None = None,
                         bin_types: tuple[str, ...] = BIN_TYPES) -> DataFrame:
    """PSI of each profiled column for every population in ``df``, told apart by ``by``.

    Numbers beyond the baseline's range fall in no bin but count as rows. ``columns`` may name some of the profiled columns.
    """
    spark: SparkSession = df.sparkSession
    features = spark.read.parquet(os.path.join(path, "features"))
    kinds = {r["feature"]: r["kind"] for r in features.collect() if columns is None or r["feature"] in columns}  # one row per column
    edges = {(r["bin_type"], r["feature"]): r["edges"] for r in spark.read.parquet(os.path.join(path, "edges")).collect()}

    def bin_of(bin_type: str, feature: str):
        if kinds[feature] == "categorical":
            return (finite(feature) if _is_number(df, feature) else F.col(feature)).cast("string")
        inside = binning.bin_index(finite(feature), F.array(*map(F.lit, edges[bin_type, feature])), outside="none")
        return F.when(finite(feature).isNotNull(), F.coalesce(inside.cast("string"), F.lit(_OUTSIDE)))

    cells = F.array(*[F.struct(F.lit(t).alias("bin_type"), F.lit(f).alias("feature"), bin_of(t, f).alias("bin")) for t in bin_types for f in kinds])
    key = [by, "bin_type", "feature"]
    now = df.select(by, F.inline(cells)).groupBy(*key, "bin").agg(F.count(F.lit(1)).alias("cur"))
    totals = now.groupBy(*key).agg(F.coalesce(F.sum(F.when(F.col("bin").isNotNull(), F.col("cur"))), F.lit(0)).alias("n_cur")).join(
        F.broadcast(features), "feature")
    base = totals.select(*key).join(spark.read.parquet(os.path.join(path, "counts")), ["bin_type", "feature"])
    both = (base.select(*key, "bin", F.col("n").alias("base"), F.lit(0).alias("cur"))
            .unionByName(now.filter("bin IS NOT NULL").select(*key, "bin", F.lit(0).alias("base"), "cur"))
            .groupBy(*key, "bin").agg(F.sum("base").alias("base"), F.sum("cur").alias("cur")))
    shares = both.join(totals, key).filter((F.col("kind") != "numeric") | (F.col("bin") != _OUTSIDE))
    parts = F.sum(psi_term(F.try_divide("base", "n_base"), F.try_divide("cur", "n_cur")))
    psi = shares.filter("n_base > 0 AND n_cur > 0").groupBy(*key).agg(parts.alias("psi"))
    return totals.join(psi, key, "left").select(by, "bin_type", "feature", "kind", "n_base", "n_cur", "psi", flag(F.col("psi")).alias("flag"))
