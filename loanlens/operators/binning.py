"""Bins of a numeric column: fixed edges, exact quantiles, equal width.

Bins are right-closed, ``(lower, upper]``, and the first bin also holds its
lower edge. A value's zero-based bin is the number of interior edges strictly
below it; a null value has no bin. Edges are kept as an ``array<double>`` per
group, so applying them is a narrow projection after a join to a table with
one row per group.

Exact quantiles are read from running counts over the distinct values (see
:mod:`loanlens.operators.cumulative`), never from a single-task sort or from
``percentile``'s per-group buffer of every value. The value at fractional
position ``q * (n - 1)`` is interpolated linearly between its neighbours; the
position is split into an integer quotient and remainder first, so that edges
do not depend on floating-point noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import finite
from loanlens.operators.cumulative import join_null_safe, running_totals

EDGES = "edges"


def bin_by_edges(value: str | Column, edges: list[float]) -> Column:
    """Bin index of ``value`` against fixed sorted ``edges`` (open at both ends)."""
    x = F.col(value) if isinstance(value, str) else value
    idx = F.lit(0)
    for e in edges:
        idx = idx + F.when(x > F.lit(float(e)), 1).otherwise(0)
    return F.when(x.isNotNull(), idx).cast("int")


def order_statistics(df: DataFrame, by: list[str], value: str, n_bins: int,
                     weight: str | None = None) -> DataFrame:
    """Exact quantiles at ``i / n_bins`` for ``i = 0..n_bins``: ``by..., q_index, quantile``.

    The quantile at ``q`` interpolates linearly at position ``q * (n - 1)`` of
    the sorted non-null values. With ``weight``, each input row stands for
    that many copies of its value (a histogram).
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    vals = (df.select(*by, finite(value).alias("_v"), w.alias("_w")).filter(F.col("_v").isNotNull())
            .groupBy(*by, "_v").agg(F.sum("_w").alias("_c")))
    raw = df.select(finite(value).alias("_v")).filter(F.col("_v").isNotNull())
    rt = running_totals(vals, by, ["_v"], {"c": F.col("_c")}, descending=False, cut_from=raw)
    n = F.col("c_total")
    first = F.col("c_cum") - F.col("_c")      # rank of the first copy of this value
    last = F.col("c_cum") - F.lit(1)           # rank of the last copy
    num = lambda i: i.cast("long") * (n - F.lit(1))
    lo_rank = lambda i: F.floor(num(i) / F.lit(n_bins)).cast("long")
    rem = lambda i: num(i) - lo_rank(i) * F.lit(n_bins)
    hit_lo = lambda i: (lo_rank(i) >= first) & (lo_rank(i) <= last)
    hit_hi = lambda i: (rem(i) > 0) & (lo_rank(i) + 1 >= first) & (lo_rank(i) + 1 <= last)
    steps = F.sequence(F.lit(0), F.lit(n_bins))
    hits = rt.select(*by, "_v", "_c", "c_cum", "c_total", F.explode(F.filter(steps, lambda i: hit_lo(i) | hit_hi(i))).alias("_i"))
    i = F.col("_i")
    hits = hits.select(*by, "_v", "_i", hit_lo(i).alias("_is_lo"), hit_hi(i).alias("_is_hi"),
                       rem(i).alias("_rem"))
    picks = hits.groupBy(*by, "_i").agg(
        F.max(F.when(F.col("_is_lo"), F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_is_hi"), F.col("_v"))).alias("_hi"),
        F.max("_rem").alias("_rem"))
    edge = F.when(F.col("_rem") == 0, F.col("_lo")).otherwise(
        F.col("_lo") + (F.col("_rem").cast("double") / F.lit(float(n_bins))) * (F.col("_hi") - F.col("_lo")))
    return picks.select(*by, F.col("_i").alias("q_index"), edge.alias("quantile"))


def exact_median(df: DataFrame, by: list[str], value: str, out_col: str = "median") -> DataFrame:
    """Per group median (mean of the two middle values when the count is even)."""
    stats = order_statistics(df, by, value, 2)
    return stats.filter(F.col("q_index") == 1).select(*by, F.col("quantile").alias(out_col))


def quantile_edges(df: DataFrame, by: list[str], value: str, n_bins: int,
                   weight: str | None = None) -> DataFrame:
    """Exact distinct quantile edges at ``i / n_bins``, per group: ``by..., edges``.

    Duplicated edges merge, minimum and maximum included, so a constant column
    has a single edge and one bin.
    """
    stats = order_statistics(df, by, value, n_bins, weight)
    return stats.groupBy(*by).agg(F.array_sort(F.collect_set("quantile")).alias(EDGES))


def approx_quantile_edges(df: DataFrame, by: list[str], value: str, n_bins: int,
                          accuracy: int = 10000) -> DataFrame:
    """Quantile edges from ``percentile_approx`` (rank error at most ``n / accuracy``).

    One pass with a mergeable sketch per group, for cohorts too large for an
    exact order statistic.
    """
    probs = F.array(*[F.lit(i / n_bins) for i in range(n_bins + 1)])
    v = finite(value)
    return (df.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull()).groupBy(*by)
            .agg(F.array_sort(F.array_distinct(F.percentile_approx("_v", probs, accuracy))).alias(EDGES)))


def uniform_edges(df: DataFrame, by: list[str], value: str, n_bins: int,
                  lower_pad: float = 0.0) -> DataFrame:
    """Equal-width edges from each group's minimum to maximum.

    ``lower_pad`` lowers the first edge by that share of the range.
    """
    v = finite(value)
    mm = df.select(*by, v.alias("_v")).groupBy(*by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    # the last edge is the maximum itself, as rounding could put a computed one below it
    edges = F.transform(F.sequence(F.lit(0), F.lit(n_bins)), lambda i: F.when(i == n_bins, F.col("_hi")).otherwise(
        F.col("_lo") + i.cast("double") * (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins))))
    pad = F.lit(lower_pad) * (F.col("_hi") - F.col("_lo"))
    padded = F.when(F.lit(lower_pad) > 0, F.transform(
        edges, lambda e, i: F.when(i == 0, e - pad).otherwise(e))).otherwise(edges)
    return mm.filter(F.col("_lo").isNotNull()).select(*by, padded.alias(EDGES))


def bin_index(value: str | Column, edges: str | Column = EDGES, outside: str = "clamp") -> Column:
    """Bin of ``value`` for an ``edges`` array column.

    ``outside="clamp"`` puts values beyond the edges in the first or last bin;
    ``outside="none"`` gives them no bin (null), as a baseline's edges do for
    current values outside its range.
    """
    x = F.col(value) if isinstance(value, str) else value
    e = F.col(edges) if isinstance(edges, str) else edges
    k = F.size(e)
    interior = F.slice(e, 2, F.greatest(k - 2, F.lit(0)))
    idx = F.when(k <= 2, F.lit(0)).otherwise(F.size(F.filter(interior, lambda t: t < x)))
    out = F.when(x.isNotNull(), idx)
    if outside == "none":
        inside = (x >= F.element_at(e, 1)) & (x <= F.element_at(e, -1))
        out = F.when(inside, out)
    return out.cast("int")


def bins_table(edges: DataFrame, by: list[str]) -> DataFrame:
    """One row per bin: ``by..., bin, lower, upper`` (a single edge gives one bin)."""
    e = F.col(EDGES)
    k = F.size(e)
    idx = F.sequence(F.lit(0), F.greatest(k - 2, F.lit(0)))
    rows = edges.select(*by, EDGES, F.explode(idx).alias("bin"))
    return rows.select(
        *by, F.col("bin").cast("int").alias("bin"),
        F.element_at(e, F.col("bin") + 1).alias("lower"),
        F.element_at(e, F.least(F.col("bin") + 2, k)).alias("upper"))


def with_bins(df: DataFrame, edges: DataFrame, by: list[str], value: str, out_col: str = "bin",
              outside: str = "clamp") -> DataFrame:
    """Attach each row's bin using per-group edges (one small row per group)."""
    joined = join_null_safe(df, edges, by, "left")
    return joined.withColumn(out_col, bin_index(finite(value), EDGES, outside)).drop(EDGES)


def bin_counts(df: DataFrame, edges: DataFrame, by: list[str], value: str) -> DataFrame:
    """Rows per bin (0 for empty bins): ``by..., bin, lower, upper, n``."""
    binned = with_bins(df.select(*by, value), edges, by, value)
    counts = binned.filter(F.col("bin").isNotNull()).groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("n"))
    table = bins_table(edges, by)
    out = join_null_safe(table, counts, [*by, "bin"], "left")
    return out.select(*by, "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
