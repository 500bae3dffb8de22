"""Early-warning features, alert rules, monitors and the collections watchlist.

Two presets cover the portfolio: revolving cards (utilisation and payment
behaviour) and fixed-term instalment loans (payment shortfall and days past
due). Each preset has trailing features, a rule that turns features into
a 0/1 alert, and a monthly monitor of the alert rate against the later default
rate. Thresholds are parameters with the portfolio's defaults.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import clip, ratio
from loanlens.operators.rolling import history, reached, rose, trailing

# ---------------------------------------------------------------------------
# Payment ratios from raw amounts.


def utilization(balance: str = "balance", limit: str = "credit_limit") -> Column:
    """Balance over credit limit; null on a null operand or a zero limit."""
    return ratio(balance, limit)


def payment_ratio(paid: str, due: str, cap: float = 1.2) -> Column:
    """Paid over due, clipped to ``[0, cap]``; null on null or zero due."""
    return clip(ratio(paid, due), 0.0, cap)


def shortfall_ratio(sched: str = "sched_pmt", actual: str = "actual_pmt") -> Column:
    """Unpaid share of the instalment, clipped to ``[0, 1]``."""
    return clip(ratio(F.col(sched) - F.col(actual), sched), 0.0, 1.0)


def with_card_ratios(statements: DataFrame) -> DataFrame:
    return statements.withColumns({
        "utilization": utilization(),
        "payment_ratio": payment_ratio("paid_amount", "min_due"),
    })


def with_loan_ratios(loan_months: DataFrame) -> DataFrame:
    return loan_months.withColumns({
        "pay_ratio": payment_ratio("actual_pmt", "sched_pmt"),
        "shortfall_ratio": shortfall_ratio(),
    })


# ---------------------------------------------------------------------------
# Presets.


CARD_HISTORY = ("card_id", "statement_date", "statement_id")
LOAN_HISTORY = ("loan_id", "as_of_date", "record_id")


def _any_of(terms: dict[str, Column]) -> Column:
    return F.when(reduce(or_, terms.values()), 1).otherwise(0)


@dataclass(frozen=True)
class RevolvingRule:
    """Alert when utilisation is high and payments low, or on misses, DPD or a rising trend."""

    util_max: float = 0.95
    pay_avg: float = 0.65
    misses: float = 2
    dpd: float = 30
    trend: float = 0.12

    def terms(self) -> dict[str, Column]:
        """The conditions of which each raises the alert."""
        return {"util_pay": (F.col("util_6m_max") >= self.util_max) & (F.col("pay_3m_avg") <= self.pay_avg),
                "missed": F.col("miss_6m_sum") >= self.misses,
                "dpd30": F.col("any_dpd30_6m") == 1,
                "util_trend": F.col("util_trend") >= self.trend}

    def alert(self) -> Column:
        return _any_of(self.terms())


@dataclass(frozen=True)
class FixedTermRule:
    """Alert on recent DPD, repeated misses, a large shortfall or a worsening bucket."""

    dpd: float = 30
    misses: float = 2
    shortfall: float = 0.35

    def terms(self) -> dict[str, Column]:
        """The conditions of which each raises the alert."""
        return {"dpd30": F.col("any_dpd30_6m") == 1,
                "missed": F.col("miss_6m_sum") >= self.misses,
                "shortfall": F.col("shortfall_3m_avg") >= self.shortfall,
                "worsened": F.col("dpd_worsened") == 1}

    def alert(self) -> Column:
        return _any_of(self.terms())


REVOLVING_FEATURES = ["util_3m_avg", "util_6m_avg", "util_6m_max", "pay_3m_avg", "pay_6m_avg",
                      "pay_6m_min", "pay_6m_std", "miss_6m_sum", "any_dpd30_6m", "util_trend"]

FIXED_TERM_FEATURES = ["shortfall_3m_avg", "shortfall_6m_avg", "shortfall_6m_std",
                       "miss_3m_sum", "miss_6m_sum", "any_dpd30_6m", "any_dpd60_12m", "dpd_lag1"]


def revolving_features(statements: DataFrame, dpd: float = 30) -> DataFrame:
    """Ratios, the nine trailing features of a card and its utilisation trend, on every row."""
    past = history(*CARD_HISTORY)
    used, paid = "utilization", "payment_ratio"
    return with_card_ratios(statements).withColumns({
        "util_3m_avg": trailing(F.avg, used, 3, past),
        "util_6m_avg": trailing(F.avg, used, 6, past),
        "util_6m_max": trailing(F.max, used, 6, past),
        "pay_3m_avg": trailing(F.avg, paid, 3, past),
        "pay_6m_avg": trailing(F.avg, paid, 6, past),
        "pay_6m_min": trailing(F.min, paid, 6, past),
        "pay_6m_std": trailing(F.stddev_samp, paid, 6, past),
        "miss_6m_sum": trailing(F.sum, "missed_payment", 6, past),
        "any_dpd30_6m": trailing(F.max, reached("dpd_bucket", dpd), 6, past),
    }).withColumn("util_trend", F.col("util_3m_avg") - F.col("util_6m_avg"))


def revolving_alert_flags(statements: DataFrame, rule: RevolvingRule = RevolvingRule(), carry: tuple[str, ...] = ()) -> DataFrame:
    """Complete revolving statements with their features, alert flag and the columns named in ``carry``.

    The label stays optional: unlabelled recent months are the ones a
    watchlist needs, so only the features must be complete.
    """
    df = revolving_features(statements, rule.dpd).dropna(subset=REVOLVING_FEATURES)
    return df.withColumn("alert", rule.alert()).select(
        "statement_id", "account_id", "card_id", "statement_date", *REVOLVING_FEATURES,
        "alert", "default_next_3m", *carry)


def fixed_term_features(loan_months: DataFrame, dpd: float = 30) -> DataFrame:
    """Ratios, the seven trailing features of a loan and its last change of DPD bucket, on every row."""
    past = history(*LOAN_HISTORY)
    unpaid, missed = "shortfall_ratio", "missed_payment"
    return with_loan_ratios(loan_months).withColumns({
        "shortfall_3m_avg": trailing(F.avg, unpaid, 3, past),
        "shortfall_6m_avg": trailing(F.avg, unpaid, 6, past),
        "shortfall_6m_std": trailing(F.stddev_samp, unpaid, 6, past),
        "miss_3m_sum": trailing(F.sum, missed, 3, past),
        "miss_6m_sum": trailing(F.sum, missed, 6, past),
        "any_dpd30_6m": trailing(F.max, reached("dpd_bucket", dpd), 6, past),
        "any_dpd60_12m": trailing(F.max, reached("dpd_bucket", 60), 12, past),
        "dpd_lag1": F.lag("dpd_bucket").over(past),
        "dpd_worsened": rose("dpd_bucket", past),
    })


def fixed_term_alert_flags(loan_months: DataFrame, rule: FixedTermRule = FixedTermRule()) -> DataFrame:
    """Complete loan months with their features, DPD transition and alert flag."""
    df = fixed_term_features(loan_months, rule.dpd).dropna(subset=FIXED_TERM_FEATURES)
    return df.withColumn("alert", rule.alert()).select(
        "record_id", "loan_id", "as_of_date", "dpd_bucket", "shortfall_3m_avg",
        "shortfall_6m_avg", "shortfall_6m_std", "miss_3m_sum", "miss_6m_sum",
        "any_dpd30_6m", "any_dpd60_12m", "dpd_lag1", "dpd_worsened", "alert",
        "default_next_6m")


# ---------------------------------------------------------------------------
# Monitors and watchlist.


def alert_monitor(flags: DataFrame, date_col: str, label_col: str,
                  distinct: dict[str, str], approx_rsd: float | None = None) -> DataFrame:
    """Per date: distinct entity counts, rows, alert rate and later default rate.

    ``distinct`` maps output names to id columns. With ``approx_rsd`` the
    distinct counts are HyperLogLog++ estimates of that relative standard
    deviation, which need no second shuffle.
    """
    counts = []
    for out, c in distinct.items():
        if approx_rsd is None:
            counts.append(F.countDistinct(c).alias(out))
        else:
            counts.append(F.approx_count_distinct(c, approx_rsd).alias(out))
    return flags.groupBy(date_col).agg(
        *counts,
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("alert").cast("double")).alias("alert_rate"),
        F.avg(F.col(label_col).cast("double")).alias("default_rate"),
    )


def revolving_monitor(flags: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    return alert_monitor(flags, "statement_date", "default_next_3m",
                         {"n_accounts": "account_id", "n_cards": "card_id"}, approx_rsd).select(
        "statement_date", "n_accounts", "n_cards", "n_rows", "alert_rate", "default_rate")


def fixed_term_monitor(flags: DataFrame, count_name: str = "n_loans",
                       with_rows: bool = False) -> DataFrame:
    out = alert_monitor(flags, "as_of_date", "default_next_6m", {count_name: "loan_id"})
    cols = ["as_of_date", count_name] + (["n_rows"] if with_rows else []) + [
        "alert_rate", "default_rate"]
    return out.select(*cols)


def latest_watchlist(flags: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` most urgent loans at the portfolio's latest month.

    The latest month is one scalar aggregate, joined back as a broadcast of a
    single row; the top ``n`` is a per-partition top-k merged on the driver
    (``TakeOrderedAndProject``), so no full sort happens.
    """
    latest = flags.agg(F.max("as_of_date").alias("as_of_date"))
    at_latest = flags.join(F.broadcast(latest), "as_of_date")
    order = [F.col("alert").desc(), F.col("dpd_bucket").desc(),
             F.col("shortfall_3m_avg").desc(), F.col("miss_6m_sum").desc(),
             F.col("loan_id").asc(), F.col("record_id").asc()]
    top = at_latest.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "loan_id", "record_id", "as_of_date", "alert", "dpd_bucket",
        "shortfall_3m_avg", "miss_6m_sum", "any_dpd30_6m", "dpd_worsened")


# ---------------------------------------------------------------------------
# DPD ladder.


def dpd_ladder(panel: DataFrame, *, entity: str, date_col: str, id_col: str,
               deteriorates: Column, cures: Column, out_col: str = "dpd_ladder",
               carry: list[str] | None = None, step: int = 30, cap: int = 90) -> DataFrame:
    """Delinquency bucket rebuilt from each entity's own payment history.

    Starting at 0 before the first row, a deteriorating row adds ``step``
    (capped at ``cap``), a curing row subtracts ``step`` (floored at 0), and
    any other row holds. The recurrence is clamped, so a running sum cannot
    express it; instead each entity's short monthly history is folded in
    order with the ``aggregate`` higher-order function and exploded back.
    Output: one row per input row with ``entity``, ``date_col``, ``id_col``,
    the ``carry`` columns and ``out_col``; carrying columns through the fold
    avoids a join back to the panel.
    """
    carry = [c for c in (carry or []) if c not in (entity, date_col, id_col)]
    events = panel.select(
        entity, date_col, id_col, *carry,
        F.when(deteriorates, 1).when(cures, -1).otherwise(0).alias("_move"))
    hist = events.groupBy(entity).agg(
        F.sort_array(F.collect_list(F.struct(date_col, id_col, "_move", *carry))).alias("_h"))
    fold = F.expr(
        f"aggregate(_h, named_struct('lvl', 0, 'out', cast(array() as array<int>)), "
        f"(acc, x) -> named_struct("
        f"'lvl', least({cap}, greatest(0, acc.lvl + {step} * x._move)), "
        f"'out', array_append(acc.out, least({cap}, greatest(0, acc.lvl + {step} * x._move))))"
        f").out")
    zipped = hist.select(entity, F.inline(F.arrays_zip(F.col("_h").alias("h"), fold.alias("lvl"))))
    return zipped.select(entity, *[F.col(f"h.{c}").alias(c) for c in (date_col, id_col, *carry)],
                         F.col("lvl").alias(out_col))
