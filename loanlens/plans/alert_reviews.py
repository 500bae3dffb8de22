"""How well the early-warning alerts work: per rule, as known at the time, and how early they come."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import early_warning as ew
from loanlens.operators.rolling import history
from loanlens.plans import early_warning_jobs as jobs
from loanlens.session import materialized, run_dir
from loanlens.sources import ingest, tables


def rule_review(flags: DataFrame, terms: dict[str, Column], label: str) -> DataFrame:
    """Alerts and later defaults per rule of an alert, and of the alert itself as rule ``any``.

    Rows without a label are left out. ``n_alone`` counts the alerts that no other rule raised, so those that are lost
    if the rule goes. A rule that never fires keeps its row.
    """
    rows = flags.filter(F.col(label).isNotNull())
    fired = reduce(add, (term.cast("int") for term in terms.values()))
    bad = F.col(label) == 1
    counts = lambda rule, hit: F.struct(
        F.lit(rule).alias("rule"), F.count_if(hit).alias("n_alerts"), F.count_if(hit & bad).alias("n_caught"),
        F.count_if(hit & (fired == 1)).alias("n_alone"))
    found = rows.agg(F.count("*").alias("n_rows"), F.count_if(bad).alias("n_defaults"),
                     F.array(*(counts(*item) for item in terms.items()), counts("any", F.col("alert") == 1)).alias("rules"))
    precision = F.try_divide("n_caught", "n_alerts")
    return found.select("n_rows", "n_defaults", F.inline("rules")).select(
        "rule", "n_rows", "n_defaults", "n_alerts", "n_caught", "n_alone", precision.alias("precision"),
        F.try_divide("n_caught", "n_defaults").alias("recall"),
        F.try_divide(precision, F.try_divide("n_defaults", "n_rows")).alias("lift"))


def alert_rule_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and lift of every early-warning rule of cards and instalment loans."""
    cards = rule_review(jobs.revolving_alert_flags(spark, base_dir), ew.RevolvingRule().terms(), "default_next_3m")
    loans = rule_review(jobs.fixed_term_alert_flags(spark, base_dir), ew.FixedTermRule().terms(), "default_next_6m")
    return cards.select(F.lit("revolving").alias("portfolio"), "*").unionByName(loans.select(F.lit("fixed_term").alias("portfolio"), "*"))


def alert_episodes(flags: DataFrame, past_due: int = 90) -> DataFrame:
    """Unbroken runs of alerts per card, and the months from their start until the card was ``past_due`` days late.

    ``flags`` has a row per complete statement with ``alert`` and ``dpd_bucket``; months without one don't break a run. An alert on
    a card's first row may have begun earlier, and one on its last may go on.
    """
    past = history(*ew.CARD_HISTORY)
    before, after = F.lag("alert").over(past), F.lead("alert").over(past)
    begins = (F.col("alert") == 1) & (F.coalesce(before, F.lit(0)) == 0)
    rows = (flags.withColumns({"begins": begins.cast("int"), "is_first": before.isNull().cast("int"), "is_last": after.isNull().cast("int")})
            .withColumn("episode", F.sum("begins").over(past).cast("int")))
    found = rows.filter("alert = 1").groupBy("card_id", "episode").agg(
        F.min("statement_date").alias("start_date"), F.max("statement_date").alias("end_date"), F.count("*").alias("n_rows"),
        F.max("is_first").alias("start_unknown"), F.max("is_last").alias("is_open"),
        F.min(F.when(F.col("dpd_bucket") >= past_due, F.col("statement_date"))).alias("first_90_date"))
    month = lambda c: 12 * F.year(c) + F.month(c)
    return found.withColumn("lead_months", month("first_90_date") - month("start_date"))


def alert_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every episode of alerts on a card, with the warning it gave before the card was 90 days past due."""
    return alert_episodes(ew.revolving_alert_flags(jobs.latest_statements(spark, base_dir), carry=("dpd_bucket",)))


def flags_as_known(versions: DataFrame, now: DataFrame, run_after_days: int = 10) -> DataFrame:
    """``(statement_id, card_id, statement_date, alert)`` as the run of each statement date gave them.

    A run sees the versions loaded by its day, ``run_after_days`` after the statement date. Where nothing of a card came later
    than that, the run gave what is known ``now``. Only the other card-months are flagged again, each from the history it had.
    """
    run_day = lambda date: F.date_add(date, run_after_days)
    loaded = F.to_date("loaded_at")
    firsts = versions.groupBy("statement_id").agg(F.min("statement_date").alias("first_date"))
    late = (versions.join(firsts, "statement_id").filter(loaded > run_day("first_date"))
            .select(F.col("card_id").alias("late_card"), "first_date", loaded.alias("late_day")).distinct())
    months = versions.select("card_id", F.col("statement_date").alias("run_date")).distinct()
    other = months.join(late, (F.col("card_id") == F.col("late_card")) & (F.col("first_date") <= F.col("run_date"))
                        & (F.col("late_day") > run_day("run_date")), "left_semi")
    known = versions.join(other, "card_id").filter((F.col("statement_date") <= F.col("run_date")) & (loaded <= run_day("run_date")))
    # a card has one history per run
    seen = known.withColumns({"card_id": F.struct("card_id", "run_date"), "statement_id": F.struct("run_date", "statement_id")}).drop("run_date")
    again = ew.revolving_alert_flags(ingest.latest_versions(seen, "statement_id")).filter(F.col("statement_date") == F.col("card_id.run_date"))
    columns = ["statement_id", "card_id", "statement_date", "alert"]
    same = now.join(other.withColumnRenamed("run_date", "statement_date"), ["card_id", "statement_date"], "left_anti")
    return again.select("statement_id.statement_id", "card_id.card_id", "statement_date", "alert").unionByName(same.select(*columns))


def alerts_as_known(spark: SparkSession, base_dir: str, out_dir: str | None = None, run_after_days: int = 10) -> DataFrame:
    """Alerts per month as known when they were raised, against those that today's corrected statements give.

    Writes the flagged statements of every run to ``out_dir/known_flags`` and today's to ``out_dir/flags``.
    """
    out_dir = out_dir or run_dir(spark, "alerts_as_known")
    versions = tables.read_table(spark, base_dir, "card_statements")
    now = jobs.revolving_alert_flags(spark, base_dir, out_dir)
    then = materialized(flags_as_known(versions, now, run_after_days), out_dir, "known_flags")
    outcomes = jobs.latest_statements(spark, base_dir).select("statement_id", "default_next_3m")
    side = lambda flags, name: flags.select("statement_id", "statement_date", F.col("alert").alias(name))
    both = side(then, "then").join(side(now, "now"), ["statement_id", "statement_date"], "full").join(outcomes, "statement_id", "left")
    was, is_now = (F.coalesce(F.col(c) == 1, F.lit(False)) for c in ("then", "now"))
    rate = lambda alert: F.avg(F.when(alert, F.col("default_next_3m").cast("double")))
    return both.groupBy("statement_date").agg(
        F.count("then").alias("n_then"), F.count("now").alias("n_now"), F.count_if(was).alias("alerts_then"), F.count_if(is_now).alias("alerts_now"),
        F.count_if(is_now & ~was).alias("n_missed"), F.count_if(was & ~is_now).alias("n_withdrawn"),
        rate(was).alias("default_rate_then"), rate(is_now).alias("default_rate_now"))
