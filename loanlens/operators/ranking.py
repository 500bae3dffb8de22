"""Discrimination metrics of a score against a 0/1 label, per group.

Everything is read from one ranked score table (distinct scores with their
positive and negative counts and the running counts from the highest score),
so AUC, average precision, KS and the curves share one shuffle and no metric
sorts the raw rows in a single task. Every function takes ``by`` columns, so
splits, months, segments, bins and competing models use one code path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.cumulative import join_null_safe, ranked_scores, running_totals


def _col(name: str):
    return lambda: F.col(name)


# running counts from the highest score, group totals, and counts at the score
P, N = _col("tp_total"), _col("fp_total")
TP, FP = _col("tp_cum"), _col("fp_cum")
POS, NEG = _col("pos"), _col("neg")


def _auc_terms() -> Column:
    # negatives at this score outrank none of the positives at or above it,
    # except for ties, which count one half
    return NEG() * (TP() - POS() + POS() / F.lit(2.0))


def ranking_summary(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Per group: ``n, n_pos, auc, gini, pr_auc, ks``.

    ``auc`` counts ties one half and is null when a class is empty; ``pr_auc``
    is the step-wise average precision (null without positives); ``ks`` is the
    largest gap between the two classes' score distributions.
    """
    r = ranked_scores(df, by, score, label)
    agg = r.groupBy(*by).agg(
        F.first("tp_total").alias("_P"), F.first("fp_total").alias("_N"),
        F.sum(_auc_terms()).alias("_auc_sum"),
        F.sum(F.try_divide(POS().cast("double") * TP(), TP() + FP())).alias("_ap_sum"),
        F.max(F.abs(F.try_divide(TP(), P()) - F.try_divide(FP(), N()))).alias("_ks"),
    )
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    auc = F.when(both, F.col("_auc_sum") / (F.col("_P").cast("double") * F.col("_N")))
    return agg.select(
        *by,
        (F.col("_P") + F.col("_N")).cast("long").alias("n"),
        F.col("_P").cast("long").alias("n_pos"),
        auc.alias("auc"),
        (F.lit(2.0) * auc - F.lit(1.0)).alias("gini"),
        F.when(F.col("_P") > 0, F.col("_ap_sum") / F.col("_P")).alias("pr_auc"),
        F.when(both, F.col("_ks")).alias("ks"),
    )


def roc_points(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """``(threshold, fpr, tpr)`` per distinct score, plus the (null, 0, 0) start."""
    r = ranked_scores(df, by, score, label)
    pts = r.select(*by, F.col(score).cast("double").alias("threshold"),
                   F.try_divide(FP(), N()).alias("fpr"), F.try_divide(TP(), P()).alias("tpr"))
    starts = r.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return starts.unionByName(pts)


def pr_points(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """``(threshold, precision, recall)`` per distinct score, plus the (null, 1, 0) end."""
    r = ranked_scores(df, by, score, label)
    pts = r.select(*by, F.col(score).cast("double").alias("threshold"),
                   F.try_divide(TP(), TP() + FP()).alias("precision"), F.try_divide(TP(), P()).alias("recall"))
    ends = r.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(ends)


def confusion_counts(df: DataFrame, by: list[str], score: str, label: str,
                     threshold: float = 0.5, strict: bool = True) -> DataFrame:
    """Four confusion cells and accuracy of the label ``score > threshold``
    (``>=`` when ``strict`` is false)."""
    s, y = F.col(score), F.col(label)
    pred = (s > threshold) if strict else (s >= threshold)
    rows = df.filter(s.isNotNull() & y.isNotNull())

    def cell(p: bool, a: int) -> Column:
        return F.count_if((pred == F.lit(p)) & (y == a))

    out = rows.groupBy(*by).agg(
        cell(True, 1).alias("tp"), cell(True, 0).alias("fp"),
        cell(False, 0).alias("tn"), cell(False, 1).alias("fn"), F.count(F.lit(1)).alias("_n"))
    return out.withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("_n")).drop("_n")


def top_fraction_lift(df: DataFrame, by: list[str], score: str, label: str, id_col: str,
                      fractions: tuple[float, ...] = (0.01, 0.05, 0.10, 0.20)) -> DataFrame:
    """Precision, recall and lift among the ``k = max(1, ceil(frac * n))`` highest
    scores per group; exactly ``k`` rows are taken, ties broken by lower ``id_col``.

    The boundary score of each fraction is found on the ranked score table.
    Only when ``k`` cuts through a tie is that one tie group ranked by id, with
    the same bucketed running count, so no group is ever sorted in one task.
    """
    for f in fractions:
        if not 0 < f <= 1:
            raise ValueError(f"fraction {f} outside (0, 1]")
    r = ranked_scores(df, by, score, label)
    cnt = TP() + FP()
    n = P() + N()
    fr = F.array(*[F.lit(float(f)) for f in fractions])
    k_of = lambda f: F.greatest(F.lit(1).cast("long"), F.ceil(f * n.cast("double")).cast("long"))
    boundary = r.select(
        *by, score, "pos", "neg", "tp_cum", "fp_cum", "tp_total", "fp_total",
        F.explode(F.filter(fr, lambda f: (cnt - POS() - NEG() < k_of(f)) & (k_of(f) <= cnt))).alias("top_frac"))
    boundary = boundary.withColumns({
        "k": k_of(F.col("top_frac")),
        "_need": k_of(F.col("top_frac")) - (cnt - POS() - NEG()),
    })
    # tie groups that k cuts through: rank their rows by id
    partial = boundary.filter(F.col("_need") < POS() + NEG()).select(*by, score, "top_frac", "_need")
    rows = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        *by, score, id_col, F.col(label).alias("_y"))
    tied = join_null_safe(rows, F.broadcast(partial), [*by, score])
    tied = running_totals(tied, [*by, "top_frac"], [id_col],
                          {"_one": F.lit(1), "_bad": F.when(F.col("_y") == 1, 1).otherwise(0)},
                          descending=False)
    taken = tied.filter(F.col("_one_cum") == F.col("_need")).select(
        *by, "top_frac", F.col("_bad_cum").alias("_bad_in_tie"))
    out = join_null_safe(boundary, taken, [*by, "top_frac"], "left")
    bad = TP() - POS() + F.coalesce(F.col("_bad_in_tie"), POS())
    base_rate = F.try_divide(P(), n)
    precision = bad / F.col("k")
    summary = ranking_summary(df, by, score, label).select(*by, "pr_auc")
    res = out.select(
        *by, F.col("top_frac"), (F.col("top_frac") * 100.0).alias("top_pct"),
        F.col("k"), precision.alias("precision_at_top"),
        F.try_divide(bad, P()).alias("recall_at_top"),
        F.col(score).cast("double").alias("threshold"), base_rate.alias("base_rate"),
        F.when(base_rate > 0, precision / base_rate).alias("lift_vs_base_rate"),
        n.cast("long").alias("n"), P().cast("long").alias("n_pos"))
    res = join_null_safe(res, summary, by, "left")
    return res.select(*by, "top_frac", "top_pct", "k", "precision_at_top", "recall_at_top",
                      "threshold", "base_rate", "lift_vs_base_rate", "pr_auc", "n", "n_pos")


def brier(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Rows and mean squared error of the probability per group (labelled rows)."""
    s, y = F.col(score).cast("double"), F.col(label).cast("double")
    rows = df.filter(s.isNotNull() & y.isNotNull())
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg((s - y) * (s - y)).alias("brier"))


def ks_p_value(d: Column, n1: Column, n2: Column, terms: int = 40) -> Column:
    """Two-sided p-value of the two-sample KS statistic (limiting distribution).

    Uses ``2 * sum_j (-1)^(j-1) exp(-2 j^2 lambda^2)`` with the effective size
    correction ``lambda = (sqrt(ne) + 0.12 + 0.11/sqrt(ne)) * d`` and returns 1
    for small ``lambda``, where the series does not converge.
    """
    ne = n1.cast("double") * n2.cast("double") / (n1 + n2).cast("double")
    lam = (F.sqrt(ne) + F.lit(0.12) + F.lit(0.11) / F.sqrt(ne)) * d
    lam2 = lam * lam
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, j: acc + F.when(j % 2 == 1, F.lit(2.0)).otherwise(F.lit(-2.0))
        * F.exp(F.lit(-2.0) * (j * j).cast("double") * lam2))
    p = F.when(lam < 0.2, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), series)))
    return F.when(d.isNotNull() & (n1 > 0) & (n2 > 0), p)

