"""Early-warning jobs over the raw statement and loan-month extracts.

Each public function takes a session and the folder holding the extracts and
returns a DataFrame. The end-to-end jobs (``ews_revolving``, ``ews_fixed_term``
and the two ingest jobs) also write their tables below ``out_dir``, which
defaults to a fresh folder under the session's shared checkpoint folder, and
return the written result read back, so downstream work starts from the
table and not from the whole lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import clean_label, finite
from loanlens.operators import early_warning as ew
from loanlens.operators import modeling, ranking, vintage
from loanlens.operators.rolling import history, reached, rose, trailing
from loanlens.session import materialized, run_dir
from loanlens.sources import ingest, tables


def latest_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card statements reduced to the latest version per statement_id."""
    return ingest.latest_versions(tables.read_table(spark, base_dir, "card_statements"),
                                  "statement_id")


def latest_loan_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan months reduced to the latest version per record_id."""
    return ingest.latest_versions(tables.read_table(spark, base_dir, "loan_months"), "record_id")


# ---------------------------------------------------------------------------
# Ingest.


def _ingest(spark: SparkSession, base_dir: str, feed: ingest.Feed, name: str,
            out_dir: str | None) -> DataFrame:
    store = ingest.run_batch_ingest(spark, base_dir, feed, out_dir or run_dir(spark, name))
    cols = [f.name for f in tables.SCHEMAS[feed.table].fields]
    return store.curated().select(cols)


def statement_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate raw statements: latest version per statement_id, invalid rows quarantined."""
    return _ingest(spark, base_dir, ingest.statement_feed(), "statement_ingest", out_dir)


def loan_month_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate raw loan months: latest version per record_id, invalid rows quarantined."""
    return _ingest(spark, base_dir, ingest.loan_month_feed(), "loan_month_ingest", out_dir)


# ---------------------------------------------------------------------------
# Ratios and single features.


def payment_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Utilisation and payment ratios of cards, pay and shortfall ratios of loans."""
    null = F.lit(None).cast("double")
    cards = ew.with_card_ratios(latest_statements(spark, base_dir)).select(
        F.lit("card").alias("source"), F.col("statement_id").alias("id"),
        "utilization", "payment_ratio", null.alias("pay_ratio"), null.alias("shortfall_ratio"))
    loans = ew.with_loan_ratios(latest_loan_months(spark, base_dir)).select(
        F.lit("loan").alias("source"), F.col("record_id").alias("id"),
        null.alias("utilization"), null.alias("payment_ratio"), "pay_ratio", "shortfall_ratio")
    return cards.unionByName(loans)


def _of_cards(spark: SparkSession, base_dir: str, **features: Column) -> DataFrame:
    """Columns over the history of each card, by statement."""
    return ew.with_card_ratios(latest_statements(spark, base_dir)).select(
        "statement_id", "card_id", "statement_date", *(column.alias(name) for name, column in features.items()))


def rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-statement utilisation features needing two non-null values."""
    used = lambda aggregate, value="utilization": trailing(aggregate, value, 3, history(*ew.CARD_HISTORY), needed=2)
    return _of_cards(spark, base_dir, util_mean3=used(F.avg), util_sum3=used(F.sum), util_min3=used(F.min), util_max3=used(F.max),
                     util_std3=used(F.stddev_samp), util_any_ge_09=used(F.max, reached("utilization", 0.9)))


def rolling_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing six-statement mean utilisation per card."""
    return _of_cards(spark, base_dir, util_6m_avg=trailing(F.avg, "utilization", 6, history(*ew.CARD_HISTORY)))


def rolling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing six-statement count of missed payments per card."""
    return _of_cards(spark, base_dir, miss_6m_sum=trailing(F.sum, "missed_payment", 6, history(*ew.CARD_HISTORY)))


def rolling_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing six-statement lowest payment ratio per card."""
    return _of_cards(spark, base_dir, pay_6m_min=trailing(F.min, "payment_ratio", 6, history(*ew.CARD_HISTORY)))


def rolling_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing six-statement peak utilisation per card."""
    return _of_cards(spark, base_dir, util_6m_max=trailing(F.max, "utilization", 6, history(*ew.CARD_HISTORY)))


def rolling_std(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing six-statement sample deviation of the payment ratio per card."""
    return _of_cards(spark, base_dir, pay_6m_std=trailing(F.stddev_samp, "payment_ratio", 6, history(*ew.CARD_HISTORY)))


def rolling_any_ge(spark: SparkSession, base_dir: str) -> DataFrame:
    """1.0 when a card reached 30 days past due in its last six statements."""
    return _of_cards(spark, base_dir, any_dpd30_6m=trailing(F.max, reached("dpd_bucket", 30), 6, history(*ew.CARD_HISTORY)))


def trend_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-statement minus six-statement mean utilisation per card."""
    mean = lambda rows: trailing(F.avg, "utilization", rows, history(*ew.CARD_HISTORY))
    return _of_cards(spark, base_dir, util_trend=mean(3) - mean(6))


def dpd_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous row's DPD bucket and a worsening flag per loan month."""
    past = history(*ew.LOAN_HISTORY)
    return latest_loan_months(spark, base_dir).select(
        "record_id", "loan_id", "as_of_date", "dpd_bucket", F.lag("dpd_bucket").over(past).alias("dpd_lag1"),
        rose("dpd_bucket", past).alias("dpd_worsened"))


# ---------------------------------------------------------------------------
# Flags, monitors, watchlist, ladder.


def revolving_alert_flags(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features and alert flag of every complete revolving statement, written to ``out_dir/flags``."""
    return materialized(ew.revolving_alert_flags(latest_statements(spark, base_dir)),
                        out_dir or run_dir(spark, "revolving_alert_flags"), "flags")


def revolving_alert_monitor(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly alert rate and later default rate of revolving cards, written to ``out_dir/monitor``."""
    out_dir = out_dir or run_dir(spark, "revolving_alert_monitor")
    return materialized(ew.revolving_monitor(revolving_alert_flags(spark, base_dir, out_dir)), out_dir, "monitor")


def alert_monitor_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The revolving monitor with HyperLogLog++ account and card counts (1% rsd)."""
    return ew.revolving_monitor(revolving_alert_flags(spark, base_dir), approx_rsd=0.01)


def fixed_term_alert_flags(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features, DPD transition and alert flag of every complete loan month, written to ``out_dir/flags``."""
    return materialized(ew.fixed_term_alert_flags(latest_loan_months(spark, base_dir)),
                        out_dir or run_dir(spark, "fixed_term_alert_flags"), "flags")


def fixed_term_alert_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly alert rate and later default rate of instalment loans."""
    return ew.fixed_term_monitor(fixed_term_alert_flags(spark, base_dir))


def fixed_term_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 most urgent instalment loans at the latest month."""
    return ew.latest_watchlist(fixed_term_alert_flags(spark, base_dir))


def dpd_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delinquency bucket rebuilt from each card's history, against the servicer's."""
    df = ew.with_card_ratios(latest_statements(spark, base_dir))
    ladder = ew.dpd_ladder(
        df, entity="card_id", date_col="statement_date", id_col="statement_id",
        deteriorates=F.col("missed_payment") == 1,
        cures=F.coalesce(F.col("payment_ratio") > 0.6, F.lit(False)),
        carry=["dpd_bucket"])
    return ladder.select(
        "statement_id", "card_id", "statement_date", "dpd_bucket", "dpd_ladder",
        F.when(F.col("dpd_ladder") == F.col("dpd_bucket"), 1).otherwise(0).alias("matches"))


# ---------------------------------------------------------------------------
# End-to-end jobs.


def run_ews_revolving(spark: SparkSession, base_dir: str, out_dir: str,
                      rule: ew.RevolvingRule = ew.RevolvingRule()) -> dict[str, str]:
    """Raw statements -> curated store -> flagged statements -> monthly monitor.

    Every stage is written; the flags are computed from the written curated
    table and the monitor from the written flags, so a failure in a late
    stage never recomputes the early ones.
    """
    store = ingest.run_batch_ingest(spark, base_dir, ingest.statement_feed(),
                                    os.path.join(out_dir, "statements"))
    flags_path = os.path.join(out_dir, "flags")
    ew.revolving_alert_flags(store.curated(), rule).write.mode("overwrite").parquet(flags_path)
    monitor_path = os.path.join(out_dir, "monitor")
    ew.revolving_monitor(spark.read.parquet(flags_path)).write.mode("overwrite").parquet(monitor_path)
    return {"state": store.table.root, "flags": flags_path, "monitor": monitor_path}


def ews_revolving(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The revolving early-warning job; returns the monthly monitor it wrote."""
    paths = run_ews_revolving(spark, base_dir, out_dir or run_dir(spark, "ews_revolving"))
    return spark.read.parquet(paths["monitor"])


def run_ews_fixed_term(spark: SparkSession, base_dir: str, out_dir: str,
                       rule: ew.FixedTermRule = ew.FixedTermRule()) -> dict[str, str]:
    """Raw loan months -> curated store -> flags -> monitor and watchlist."""
    store = ingest.run_batch_ingest(spark, base_dir, ingest.loan_month_feed(),
                                    os.path.join(out_dir, "loan_months"))
    flags_path = os.path.join(out_dir, "flags")
    ew.fixed_term_alert_flags(store.curated(), rule).write.mode("overwrite").parquet(flags_path)
    flags = spark.read.parquet(flags_path)
    monitor_path = os.path.join(out_dir, "monitor")
    ew.fixed_term_monitor(flags, count_name="n_accounts", with_rows=True).write.mode(
        "overwrite").parquet(monitor_path)
    watchlist_path = os.path.join(out_dir, "watchlist")
    ew.latest_watchlist(flags).write.mode("overwrite").parquet(watchlist_path)
    return {"state": store.table.root, "flags": flags_path, "monitor": monitor_path,
            "watchlist": watchlist_path}


def ews_fixed_term(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The instalment-loan early-warning job; returns the monthly monitor it wrote."""
    paths = run_ews_fixed_term(spark, base_dir, out_dir or run_dir(spark, "ews_fixed_term"))
    return spark.read.parquet(paths["monitor"])


# ---------------------------------------------------------------------------
# Portfolio delinquency views.


def roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-to-month DPD roll-rate matrix of cards per product.

    Built from the curated statements (latest valid version of each), with
    the servicer's bucket and product spelling variants merged; a missing
    card-month breaks the chain rather than joining non-adjacent months.
    """
    statements = ingest.ingest_frame(spark, base_dir, ingest.statement_feed()).withColumn(
        "product", clean_label("product"))
    return vintage.roll_rates(statements, entity="card_id", date_col="statement_date",
                              bucket_col="dpd_bucket", group_cols=["product"], tie_break=["statement_id"])


def vintage_curves(spark: SparkSession, base_dir: str, default_dpd: int = 90) -> DataFrame:
    """Cumulative default rate of instalment loans by first month on the panel
    and months on book, a loan counting as defaulted from its first month at
    ``default_dpd`` days past due or worse (curated loan months)."""
    months = ingest.ingest_frame(spark, base_dir, ingest.loan_month_feed())
    return vintage.vintage_curves(months, entity="loan_id", date_col="as_of_date",
                                  defaulted=F.col("dpd_bucket") >= default_dpd)


def target_3at12(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether each instalment loan fell three instalments behind within its first 12 months on book, from
    curated loan months; written to ``out_dir/target``."""
    months = ingest.ingest_frame(spark, base_dir, ingest.loan_month_feed())
    target = vintage.delinquency_target(months, entity="loan_id", date_col="as_of_date", dpd_col="dpd_bucket")
    return materialized(target, out_dir or run_dir(spark, "target_3at12"), "target")


# ---------------------------------------------------------------------------
# Behaviour scorecard.


def behaviour_scorecard(spark: SparkSession, base_dir: str, out_dir: str | None = None, train_until: str = "2023-12-31",
                        test_from: str = "2024-04-01") -> DataFrame:
    """Default model on the cards' early-warning features, judged out of time against the rule-based alert.

    The model is fitted on labelled statements up to ``train_until`` and tested on those from ``test_from`` on; with a
    three-month outcome, a gap of three months keeps test outcomes out of the fit. Written to ``out_dir``:
    ``scored`` (every flagged statement with its default probability), ``coefficients`` and the returned ``metrics``.
    """
    out_dir = out_dir or run_dir(spark, "behaviour_scorecard")
    features, label = ew.REVOLVING_FEATURES, "default_next_3m"
    flags = revolving_alert_flags(spark, base_dir, out_dir)
    for c in features:
        flags = flags.filter(finite(c).isNotNull())
    labelled = F.col(label).isNotNull()
    fold = (F.when(labelled & (F.col("statement_date") <= F.lit(train_until).cast("date")), "train")
            .when(labelled & (F.col("statement_date") >= F.lit(test_from).cast("date")), "test"))
    rows = modeling.prepare(flags.withColumn("fold", fold), label)
    train = rows.filter(F.col("fold") == "train")
    model = modeling.pipeline(features, modeling.logistic(train.count())).fit(train)
    materialized(modeling.coefficients(spark, model, features), out_dir, "coefficients")
    scored = materialized(modeling.score(model, rows, features, proba_col="default_proba").drop("label", "pred_flag"), out_dir, "scored")
    judged = scored.filter(F.col("fold").isNotNull())
    by_model = ranking.ranking_summary(judged, ["fold"], "default_proba", label)
    by_rule = ranking.ranking_summary(judged, ["fold"], "alert", label).select("fold", F.col("auc").alias("alert_auc"))
    both_classes = (F.col("n_pos") > 0) & (F.col("n_pos") < F.col("n"))
    metrics = by_model.join(by_rule, "fold").select(
        "fold", "n", "n_pos", "auc", "gini", F.when(both_classes, F.col("ks")).alias("ks"), "alert_auc")
    return materialized(metrics, out_dir, "metrics")
