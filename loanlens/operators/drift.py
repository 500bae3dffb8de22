"""Population drift between a baseline and a current period.

Both periods are tagged and unioned, then unpivoted to ``(feature, side,
value)``: every feature is handled by one ``groupBy(feature, ...)`` instead
of one job per column, so the number of scans does not grow with the number
of features. Numeric and categorical features are unpivoted separately so
each keeps its type.

A long table may carry a weight column ``n`` (rows it stands for): a
``histogram`` of ``(side, feature, value)`` with counts is a valid input to
every operator here except the sketch-based edges, and lets one partial
aggregate of the raw rows feed a whole report.

Population stability index: ``PSI = sum((b - c) * ln(b / c))`` over bins of
baseline shares ``b`` and current shares ``c``. Smoothed variants replace a
zero share by ``1e-6``; the simple variant stays unsmoothed and is null when
a bin is empty.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import finite
from loanlens.operators import binning
from loanlens.operators.cumulative import running_totals
from loanlens.operators.ranking import ks_p_value

BASE, CUR = "baseline", "current"
SMOOTH = 1e-6
WEIGHT = "n"


def flag(psi: Column, moderate: float = 0.1, significant: float = 0.25) -> Column:
    """Monitoring traffic light for a PSI value (null stays null)."""
    return (F.when(psi.isNull(), F.lit(None).cast("string"))
            .when(psi < moderate, "No Issue").when(psi < significant, "Moderate Drift")
            .otherwise("Significant Drift"))


def long_numeric(df: DataFrame, side_col: str, features: list[str]) -> DataFrame:
    """``(side, feature, value)`` with NaN and infinities as null, nulls dropped."""
    cols = F.array(*[F.struct(F.lit(f).alias("feature"), finite(f).alias("value")) for f in features])
    return (df.select(F.col(side_col).alias("side"), F.inline(cols))
            .filter(F.col("value").isNotNull()))


def long_categorical(df: DataFrame, side_col: str, features: list[str]) -> DataFrame:
    """``(side, feature, value)`` for string features, values as stored, nulls dropped."""
    cols = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                     for f in features])
    return (df.select(F.col(side_col).alias("side"), F.inline(cols))
            .filter(F.col("value").isNotNull()))


def histogram(long: DataFrame) -> DataFrame:
    """``(side, feature, value, n)``: one row per distinct value and side, with
    the number of rows it stands for (a map-side combined aggregate)."""
    return long.groupBy("side", "feature", "value").agg(F.count(F.lit(1)).alias(WEIGHT))


def _weight(long: DataFrame) -> Column:
    return F.col(WEIGHT) if WEIGHT in long.columns else F.lit(1)


def _rows_where(cond: Column, w: Column) -> Column:
    """Rows (weighted) for which ``cond`` holds; 0 when none."""
    return F.sum(F.when(cond, w).otherwise(F.lit(0))).cast("long")


def _is_base() -> Column:
    return F.col("side") == F.lit(BASE)


def _is_cur() -> Column:
    return F.col("side") == F.lit(CUR)


def side_totals(long: DataFrame) -> DataFrame:
    w = _weight(long)
    return long.groupBy("feature").agg(_rows_where(_is_base(), w).alias("base_total"),
                                       _rows_where(_is_cur(), w).alias("cur_total"))


def psi_term(b: Column, c: Column) -> Column:
    bs = F.when(b > 0, b).otherwise(F.lit(SMOOTH))
    cs = F.when(c > 0, c).otherwise(F.lit(SMOOTH))
    return (bs - cs) * F.ln(bs / cs)


def psi_by_category(long: DataFrame) -> DataFrame:
    """Per feature and category seen on either side: counts, shares and smoothed contribution."""
    w = _weight(long)
    counts = long.groupBy("feature", "value").agg(_rows_where(_is_base(), w).alias("base_count"),
                                                  _rows_where(_is_cur(), w).alias("cur_count"))
    out = counts.join(side_totals(long), "feature")
    b = F.try_divide(F.col("base_count"), F.col("base_total"))
    c = F.try_divide(F.col("cur_count"), F.col("cur_total"))
    return out.select("feature", F.col("value").alias("category"), "base_count", "cur_count",
                      b.alias("base_share"), c.alias("cur_share"),
                      F.when((F.col("base_total") > 0) & (F.col("cur_total") > 0), psi_term(b, c))
                      .alias("contribution"))


def psi_by_bin(long: DataFrame, edges: DataFrame) -> DataFrame:
    """Per feature and baseline bin: counts, shares and smoothed contribution.

    Current values outside the baseline edges fall in no bin but stay in the
    current total. ``edges`` holds one small row per feature.
    """
    w = _weight(long)
    binned = binning.with_bins(long, F.broadcast(edges), ["feature"], "value", outside="none")
    counts = (binned.filter(F.col("bin").isNotNull()).groupBy("feature", "bin")
              .agg(_rows_where(_is_base(), w).alias("base_count"), _rows_where(_is_cur(), w).alias("cur_count")))
    table = binning.bins_table(edges, ["feature"])
    out = (table.join(counts, ["feature", "bin"], "left").join(side_totals(long), "feature"))
    bc = F.coalesce(F.col("base_count"), F.lit(0)).cast("long")
    cc = F.coalesce(F.col("cur_count"), F.lit(0)).cast("long")
    b = F.try_divide(bc, F.col("base_total"))
    c = F.try_divide(cc, F.col("cur_total"))
    return out.select("feature", "bin", "lower", "upper", bc.alias("base_count"), cc.alias("cur_count"),
                      b.alias("base_share"), c.alias("cur_share"),
                      F.when((F.col("base_total") > 0) & (F.col("cur_total") > 0), psi_term(b, c))
                      .alias("contribution"))


def out_of_range(long: DataFrame, edges: DataFrame) -> DataFrame:
    """Current values outside the baseline's edge range, per feature."""
    w = _weight(long)
    e = long.join(F.broadcast(edges), "feature")
    outside = (F.col("value") < F.element_at("edges", 1)) | (F.col("value") > F.element_at("edges", -1))
    return e.groupBy("feature").agg(_rows_where(_is_cur() & outside, w).alias("n_out_of_range"))


def total_psi(contributions: DataFrame) -> DataFrame:
    """Sum of contributions per feature (null when a side is empty)."""
    return contributions.groupBy("feature").agg(
        F.when(F.count("contribution") > 0, F.sum("contribution")).alias("psi"))


def quantile_psi(long: DataFrame, n_bins: int = 10, approx: bool = False) -> tuple[DataFrame, DataFrame]:
    """PSI contributions on the baseline's distinct quantile edges, and the edges."""
    base = long.filter(_is_base())
    weighted = WEIGHT in long.columns
    if approx:
        if weighted:
            raise ValueError("sketch-based edges need row-level input, not a histogram")
        edges = binning.approx_quantile_edges(base, ["feature"], "value", n_bins)
    else:
        edges = binning.quantile_edges(base, ["feature"], "value", n_bins, weight=WEIGHT if weighted else None)
    return psi_by_bin(long, edges), edges


def equal_width_psi(long: DataFrame, n_bins: int = 10) -> tuple[DataFrame, DataFrame]:
    """PSI contributions on equal-width bins over the baseline's range, and the edges."""
    edges = binning.uniform_edges(long.filter(_is_base()), ["feature"], "value", n_bins)
    return psi_by_bin(long, edges), edges


def own_range_psi(long: DataFrame, n_bins: int = 10) -> DataFrame:
    """Simple PSI: each side binned over its own range (left-closed, the last bin
    holding the maximum), unsmoothed; null when a bin is empty or a side constant.

    A pure shift or rescale scores 0 here, which is why reports use the
    baseline-edge variants by default.
    """
    w = _weight(long)
    mm = long.groupBy("feature", "side").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"),
                                             F.sum(w).cast("long").alias("_n"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins))
    interior = F.transform(F.sequence(F.lit(1), F.lit(n_bins - 1)),
                           lambda i: F.col("_lo") + i.cast("double") * width)
    sides = mm.select("feature", "side", "_n", (F.col("_hi") > F.col("_lo")).alias("_ok"),
                      interior.alias("_inner"))
    rows = long.join(F.broadcast(sides), ["feature", "side"])
    rows = rows.withColumn("bin", F.size(F.filter("_inner", lambda t: t <= F.col("value"))))
    counts = rows.groupBy("feature", "side", "bin").agg(F.sum(w).cast("long").alias("_c"),
                                                        F.first("_n").alias("_n"))
    shares = counts.groupBy("feature", "bin").agg(
        F.sum(F.when(_is_base(), F.col("_c") / F.col("_n"))).alias("b"),
        F.sum(F.when(_is_cur(), F.col("_c") / F.col("_n"))).alias("c"))
    ok = sides.groupBy("feature").agg(F.min(F.col("_ok").cast("int")).alias("_ok"),
                                      F.count(F.lit(1)).alias("_sides"))
    per = shares.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_bins"),
        F.count_if(F.col("b").isNull() | F.col("c").isNull()).alias("_empty"),
        F.sum((F.col("b") - F.col("c")) * F.ln(F.col("b") / F.col("c"))).alias("_psi"))
    out = per.join(ok, "feature")
    valid = (F.col("_ok") == 1) & (F.col("_sides") == 2) & (F.col("_empty") == 0) & (F.col("_bins") == n_bins)
    psi = F.when(valid, F.col("_psi"))
    return out.select("feature", psi.alias("psi"), flag(psi).alias("flag"))


def ks_test(long: DataFrame) -> DataFrame:
    """Two-sample KS statistic and p-value per feature.

    Both empirical distribution functions are read from one bucketed running
    count over the distinct values of each feature.
    """
    w = _weight(long)
    pairs = long.groupBy("feature", "value").agg(_rows_where(_is_base(), w).alias("_b"),
                                                 _rows_where(_is_cur(), w).alias("_c"))
    rt = running_totals(pairs, ["feature"], ["value"], {"b": F.col("_b"), "c": F.col("_c")},
                        cut_from=long)
    gap = F.abs(F.try_divide(F.col("b_cum"), F.col("b_total")) - F.try_divide(F.col("c_cum"), F.col("c_total")))
    agg = rt.groupBy("feature").agg(F.first("b_total").alias("n_base"), F.first("c_total").alias("n_cur"),
                                    F.max(gap).alias("_d"))
    both = (F.col("n_base") > 0) & (F.col("n_cur") > 0)
    d = F.when(both, F.col("_d"))
    return agg.select("feature", F.col("n_base").cast("long").alias("n_base"),
                      F.col("n_cur").cast("long").alias("n_cur"), d.alias("statistic"),
                      ks_p_value(d, F.col("n_base"), F.col("n_cur")).alias("p_value"))


# ---------------------------------------------------------------------------
# Chi-square.


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma ``Q(a, x)`` (series or continued fraction)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        step = d * c
        h *= step
        if abs(step - 1) < 1e-16:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


@F.pandas_udf(T.DoubleType())
def chi2_upper_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution, one value per feature row."""
    return pd.Series([None if (s is None or k is None or pd.isna(s) or pd.isna(k) or k < 1)
                      else _gamma_q(float(k) / 2.0, float(s) / 2.0) for s, k in zip(stat, dof)],
                     dtype="float64")


def chi_square_test(long: DataFrame) -> DataFrame:
    """Homogeneity test of the side-by-category table per feature (Yates at one dof)."""
    w = _weight(long)
    cells = long.groupBy("feature", "value").agg(_rows_where(_is_base(), w).alias("o_b"),
                                                 _rows_where(_is_cur(), w).alias("o_c"))
    tot = cells.groupBy("feature").agg(F.sum("o_b").alias("rb"), F.sum("o_c").alias("rc"),
                                       F.count(F.lit(1)).alias("k"))
    x = cells.join(tot, "feature")
    g = F.col("rb") + F.col("rc")
    col_total = F.col("o_b") + F.col("o_c")
    e_b = F.col("rb").cast("double") * col_total / g
    e_c = F.col("rc").cast("double") * col_total / g
    yates = F.when(F.col("k") == 2, F.lit(0.5)).otherwise(F.lit(0.0))

    def term(o: Column, e: Column) -> Column:
        dev = F.greatest(F.abs(o - e) - yates, F.lit(0.0))
        return F.try_divide(dev * dev, e)  # a side may be empty

    stat = x.groupBy("feature").agg(F.first("k").alias("n_categories"), F.first("rb").alias("rb"),
                                    F.first("rc").alias("rc"),
                                    F.sum(term(F.col("o_b"), e_b) + term(F.col("o_c"), e_c)).alias("_s"))
    ok = (F.col("n_categories") >= 2) & (F.col("rb") > 0) & (F.col("rc") > 0)
    out = stat.select("feature", F.col("n_categories").cast("long").alias("n_categories"),
                      F.when(ok, F.col("_s")).alias("statistic"),
                      F.when(ok, F.col("n_categories") - 1).cast("long").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("statistic").isNotNull(),
                                            chi2_upper_tail(F.col("statistic"), F.col("dof"))))


def psi_report(numeric: DataFrame, categorical: DataFrame | None, n_bins: int = 10,
               categorical_limit: int | None = None) -> DataFrame:
    """PSI per feature with its kind, out-of-range count, flag and rank.

    A numeric feature whose baseline has at most ``min(10, max(3, n_bins // 2))``
    distinct values is treated as categorical; non-numeric features always are.
    """
    limit = categorical_limit if categorical_limit is not None else min(10, max(3, n_bins // 2))
    distinct = (numeric.filter(_is_base()).groupBy("feature")
                .agg(F.countDistinct("value").alias("_nd")))
    contrib, edges = quantile_psi(numeric, n_bins)
    num = total_psi(contrib).join(out_of_range(numeric, edges), "feature", "left")
    kinds = (numeric.select("feature").distinct().join(distinct, "feature", "left")
             .select("feature", F.when(F.coalesce(F.col("_nd"), F.lit(0)) <= limit, "categorical")
                     .otherwise("numeric").alias("kind")))
    few_valued = kinds.filter("kind = 'categorical'").select("feature")
    cat_num = total_psi(psi_by_category(numeric.join(F.broadcast(few_valued), "feature", "left_semi")))
    numeric_rows = (kinds.join(num, "feature", "left")
                    .join(cat_num.withColumnRenamed("psi", "_cpsi"), "feature", "left")
                    .select("feature", "kind",
                            F.when(F.col("kind") == "numeric", F.col("psi")).otherwise(F.col("_cpsi")).alias("psi"),
                            F.when(F.col("kind") == "numeric", F.coalesce(F.col("n_out_of_range"), F.lit(0)))
                            .otherwise(F.lit(0)).cast("long").alias("n_out_of_range")))
    rows = numeric_rows
    if categorical is not None:
        cat = total_psi(psi_by_category(categorical)).select(
            "feature", F.lit("categorical").alias("kind"), "psi", F.lit(0).cast("long").alias("n_out_of_range"))
        rows = rows.unionByName(cat)
    w = Window.orderBy(F.col("psi").desc_nulls_last(), F.col("feature").asc())
    return rows.select("feature", "kind", "psi", "n_out_of_range", flag(F.col("psi")).alias("flag"),
                       F.row_number().over(w).alias("rank"))

