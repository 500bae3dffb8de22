"""Quality rules whose limits follow the corpus.

A fixed cutoff that suits one language or site throws out good text of
another. Here every stratum (language and source) has a quantile sketch per signal,
and a text fails where it lies far above what its own stratum holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import cut_lineage
from loanlens.llm.text_counts import text_counts

SIGNALS = ("symbol_share", "capital_share", "stutter_share")
#: Growth of the sketch's buckets: quantiles are right within 2.5 percent.
GAMMA = 1.05
LEAST = 1e-4


def _signals() -> dict[str, Column]:
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / chars, "capital_share": F.col("n_capitals") / chars,
            "stutter_share": F.col("n_stutters") / words}


def quantile_sketches(rows: DataFrame, strata: tuple[str, str]) -> DataFrame:
    """``(level, *strata, signal, bucket, n)``: mergeable quantile sketches.

    A sketch is a count per logarithmic bucket, so sketches merge by adding
    counts and don't depend on how rows are dealt. Level 0 has one per
    pair of strata, level 1 one per first stratum, level 3 one for all rows.
    """
    bucket = lambda x: F.ceil(F.log(F.greatest(F.col(x), F.lit(LEAST)) / LEAST) / math.log(GAMMA)).cast("int")
    long = rows.select(*strata, F.explode(F.array(*(
        F.struct(F.lit(s).alias("signal"), bucket(s).alias("bucket")) for s in SIGNALS))).alias("x"))
    fine = long.groupBy(*strata, "x.signal", "x.bucket").agg(F.count("*").alias("n"))
    a, b = strata
    merged = fine.select("signal", "bucket", "n", F.explode(F.array(
        F.struct(F.lit(0).alias("level"), F.col(a).alias(a), F.col(b).alias(b)),
        F.struct(F.lit(1).alias("level"), F.col(a).alias(a), F.lit(None).cast("string").alias(b)),
        F.struct(F.lit(3).alias("level"), F.lit(None).cast("string").alias(a), F.lit(None).cast("string").alias(b)),
    )).alias("s"))
    return merged.groupBy("s.level", f"s.{a}", f"s.{b}", "signal", "bucket").agg(F.sum("n").alias("n"))


def adaptive_limits(sketches: DataFrame, strata: tuple[str, str], reach: float, spread: float,
                    prior_rows: int) -> DataFrame:
    """``(*strata, limit_<signal>...)`` for every pair of strata.

    The limit of a pair's own sketch is the median plus ``reach`` times the distance from there to the
    upper quartile, taken as ``spread`` at least. It is averaged with that of the first stratum, which counts as
    ``prior_rows`` rows, as does the limit of all rows within that. So a small pair leans on its language, and no
    single row changes a limit by much.
    """
    a, b = strata
    key = ["level", a, b, "signal"]
    value = F.when(F.col("bucket") <= 0, 0.0).otherwise(LEAST * F.pow(F.lit(GAMMA), F.col("bucket") - 0.5))
    below = F.sum("n").over(Window.partitionBy(*key).orderBy("bucket"))
    total = F.sum("n").over(Window.partitionBy(*key))
    at = lambda q: F.min(F.when(F.col("below") >= q * F.col("total"), F.col("value")))
    fences = (sketches.withColumns({"value": value, "below": below, "total": total})
              .groupBy(*key).agg(at(0.5).alias("mid"), at(0.75).alias("high"), F.max("total").alias("total"))
              .withColumn("fence", F.col("mid") + reach * F.greatest(F.col("high") - F.col("mid"), F.lit(spread))))
    wide = fences.groupBy("level", a, b).agg(
        F.max("total").alias("total"),
        *(F.max(F.when(F.col("signal") == s, F.col("fence"))).alias(f"limit_{s}") for s in SIGNALS))
    limits = [f"limit_{s}" for s in SIGNALS]
    named = lambda level, tag: wide.where(F.col("level") == level).select(
        F.col(a).alias(f"{tag}_a"), F.col("total").alias(f"{tag}_n"), *(F.col(x).alias(f"{tag}_{x}") for x in limits))
    own = wide.where("level = 0").drop("level")
    language, everything = named(1, "one"), named(3, "all").drop("all_a")
    joined = own.join(language, own[a].eqNullSafe(language.one_a), "left").join(F.broadcast(everything), F.lit(True), "left")
    lean = lambda own, n, wider: (F.col(own) * F.col(n) + wider * prior_rows) / (F.col(n) + prior_rows)
    blend = lambda x: lean(x, "total", lean(f"one_{x}", "one_n", F.col(f"all_{x}")))
    return joined.select(a, b, *(blend(x).alias(x) for x in limits))


def judge_quality(docs: DataFrame, strata: tuple[str, str] = ("lang", "source"), reach: float = 4.0,
                  spread: float = 0.02, prior_rows: int = 20) -> DataFrame:
    """One row per row of ``docs`` with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 percent of the words in
    eight-word windows that repeat within the text; a null or empty text
    fails so. ``kept``: passed that, and no signal lies above its stratum's limit.
    Null strata form a stratum of their own. Repeated rows are judged alike, and an
    empty table gives an empty result. Columns besides doc_id, text and the strata are ignored.
    """
    a, b = strata
    typed = docs.select("doc_id", F.col(a).cast("string").alias("stratum_a"), F.col(b).cast("string").alias("stratum_b"), "text")
    rows = cut_lineage(text_counts(typed, ("doc_id", "stratum_a", "stratum_b")).withColumns(_signals()))
    keys = ("stratum_a", "stratum_b")
    limits = adaptive_limits(quantile_sketches(rows, keys), keys, reach, spread, prior_rows)
    limits = limits.withColumnsRenamed({"stratum_a": "of_a", "stratum_b": "of_b"})
    judged = rows.join(limits, rows.stratum_a.eqNullSafe(limits.of_a) & rows.stratum_b.eqNullSafe(limits.of_b), "left")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    within = F.lit(True)
    for s in SIGNALS:
        within &= F.col(s) <= F.col(f"limit_{s}")
    return (judged.withColumn("base_failed", failed).withColumn("kept", ~failed & within)
            .withColumnsRenamed({"stratum_a": a, "stratum_b": b}).drop("of_a", "of_b"))
