"""Mix sources to target weights by pivotal dependent rounding.

A source's share of the mix asks for a fractional number of copies of each of its
documents. The whole part is certain. The fractions are rounded in pairs: words
move at random from one document to the other, such that each keeps its
expected copies, until one of the two is whole. So a source's words never drift from its
target by more than the one fraction left at the end. The leftovers of all tasks meet
level by level in a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.common import cut_lineage, word_count

#: Fractions that one group rounds among themselves at a level of the tree.
FAN_IN = 4096
_NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), total_share: float = 1.0,
                   max_copies: float = 3.0) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes``: ``(source, size)`` rows.

    Sources take ``weights`` in turn, by code point with null last, and share
    ``total_share`` of all words. No target exceeds ``max_copies`` times its source; the excess
    goes to the others by weight until none is above. The table has one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    pattern = F.array(*(F.lit(float(w)) for w in weights))
    ranked = totals.withColumn("weight", F.get(pattern, place % len(weights)))
    # a source stays below its cap exactly if its words per weight exceed the common level. Going through sources
    # from the fewest words per weight on, the level is what is left of the mix over the weight that is left. It is
    # that of the first source that fits, and the largest, as those after it leave out what the first takes.
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    words = total_share * F.sum("source_size").over(everything)
    left = words - F.coalesce(F.sum(max_copies * F.col("source_size")).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / weight_left).withColumn(
        "fits", F.col("level") * F.col("weight") <= max_copies * F.col("source_size"))
    common = level.withColumn("common", F.max(F.when(F.col("fits"), F.col("level"))).over(everything))
    target = F.least(F.coalesce(F.col("common") * F.col("weight"), max_copies * F.col("source_size")), max_copies * F.col("source_size"))
    return common.select("source", "source_size", target.cast("double").alias("target"))


def round_in_pairs(words: np.ndarray, parts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round fractions to 0 or 1 until at most one is left, keeping the sum of ``words * parts``.

    The carried document and the next one exchange words: either way one of
    them becomes whole, and the odds of the two ways keep both expectations.
    """
    out, carried = parts.copy(), -1
    draws = rng.random(len(parts))
    for i in range(len(parts)):
        if out[i] <= _NEAR or out[i] >= 1 - _NEAR:
            out[i] = round(out[i])
            continue
        if carried < 0:
            carried = i
            continue
        a, b = carried, i
        up = min((1 - out[a]) * words[a], out[b] * words[b])  # words from b to a
        down = min(out[a] * words[a], (1 - out[b]) * words[b])  # words from a to b
        moved = up if draws[i] * (up + down) < down else -down
        out[a], out[b] = out[a] + moved / words[a], out[b] - moved / words[b]
        whole = [x for x in (a, b) if out[x] <= _NEAR or out[x] >= 1 - _NEAR]
        for x in whole:
            out[x] = round(out[x])
        carried = next((x for x in (a, b) if x not in whole), -1)
    return out


def _round_level(rows: DataFrame, groups: Column, seed: int, level: int) -> DataFrame:
    def rounded(group: pd.DataFrame) -> pd.DataFrame:
        # long documents first, so what is left at the end is a fraction of a short one
        group = group.sort_values(["words", "turn", "key"], ascending=False, kind="stable", ignore_index=True)
        rng = np.random.default_rng([seed, level, int(group["turn"].iloc[0]) & 0x7FFFFFFF])
        return group.assign(part=round_in_pairs(group["words"].to_numpy(float), group["part"].to_numpy(), rng))[list(columns)]

    columns = tuple(rows.columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.withColumn("group", groups).groupBy("source_no", "group").applyInPandas(rounded, schema)


def round_copies(units: DataFrame, seed: int = 11) -> DataFrame:
    """``(key, copies)`` from ``units``: ``(key, source_no, words, expected)``, one row per key.

    Expected copies keep their whole part; the rest is rounded at random, but
    alike in every run and however the rows are dealt. Keys without words take their whole part.
    """
    turn = F.xxhash64("key", F.lit(seed))
    rows = cut_lineage(units.select("key", "source_no", "words", turn.alias("turn"), F.floor("expected").alias("whole"),
                                    (F.col("expected") - F.floor("expected")).alias("part")))
    open_ = F.col("part").between(_NEAR, 1 - _NEAR) & (F.col("words") > 0)
    done, level = [], 0
    while True:
        largest = rows.where(open_).groupBy("source_no").count().agg(F.max("count")).first()[0] or 0
        done.append(rows.where(~open_) if largest > 1 else rows)
        if largest <= 1:
            break
        groups = F.pmod(F.xxhash64("turn", F.lit(level)), F.lit(math.ceil(largest / FAN_IN)))
        rows, level = cut_lineage(_round_level(rows.where(open_), groups, seed, level)), level + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionAll(part)
    # the one fraction left of a source goes to the nearer side
    rounded = F.when(F.col("words") > 0, F.round("part")).otherwise(0)
    return out.select("key", (F.col("whole") + rounded).cast("long").alias("copies"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"mix_size": word_count(F.col("text")),
                             "mix_key": F.xxhash64("doc_id", "source", "text")})


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), total_share: float = 1.0,
             max_copies: float = 3.0, seed: int = 11) -> DataFrame:
    """How often the mix takes each document: ``(key, doc_id, source, size, source_size, target, rows, copies)``.

    Rows with equal doc_id, source and text make one document: ``rows`` counts them, and
    ``copies`` is what they get together. ``size`` is the number of words, 0 for a null text. An empty table
    gives an empty result.
    """
    units = cut_lineage(_keyed(docs).groupBy(F.col("mix_key").alias("key")).agg(
        F.min("doc_id").alias("doc_id"), F.min("source").alias("source"), F.min("mix_size").alias("size"), F.count("*").alias("rows")))
    targets = source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, total_share, max_copies)
    targets = cut_lineage(targets.withColumn("source_no", F.coalesce(F.xxhash64("source"), F.lit(0))))
    known = targets.withColumnRenamed("source", "of_source")
    joined = units.join(known, units.source.eqNullSafe(known.of_source)).drop("of_source")
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * F.col("rows")
    copies = round_copies(joined.select("key", "source_no", F.col("size").alias("words"), expected.alias("expected")), seed)
    return joined.join(copies, "key").drop("source_no")


def mix_table(docs: DataFrame, **options: object) -> DataFrame:
    """One row per row of ``docs``: ``(doc_id, size, source_size, target, taken)``, ``taken`` in words."""
    plan = plan_mix(docs, **options)
    # equal rows share their copies out evenly: some take one more than others
    more = F.col("copies") % F.col("rows")
    each = F.explode(F.array(F.struct(more.alias("n"), F.lit(1).alias("extra")),
                             F.struct((F.col("rows") - more).alias("n"), F.lit(0).alias("extra"))))
    shares = plan.withColumn("share", each).where("share.n > 0")
    taken = F.col("size") * (F.floor(F.col("copies") / F.col("rows")) + F.col("share.extra"))
    return shares.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"),
                         F.explode(F.sequence(F.lit(1).cast("long"), F.col("share.n"))).alias("row")).drop("row")


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the plan takes it, with its own columns.

    Equal rows stand for one document and come back as often as they are taken together.
    """
    plan = plan_mix(docs, **options).where("copies > 0").select(F.col("key").alias("plan_key"), "copies")
    once = _keyed(docs).dropDuplicates(["mix_key"])
    mixed = once.join(plan, F.col("mix_key") == F.col("plan_key"))
    return mixed.withColumn("mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(*docs.columns)
