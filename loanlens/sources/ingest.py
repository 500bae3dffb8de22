"""Curating raw extracts: latest version per record, validation, quarantine.

Raw statement and loan-month files repeat records: a resend is an exact copy,
a correction repeats the id with a later ``loaded_at``. The curated table keeps
the latest version of each id; a latest version that breaks a rule goes to the
quarantine with the name of the first rule it breaks.

Keeping the latest version is one shuffle on the record id with a
``row_number() = 1`` filter, which Spark plans with a partial per-partition
limit before the exchange, so copies are dropped map-side. Record ids are
near-unique, so the shuffle has no hot key.

The curated state is a :class:`~loanlens.sources.snapshots.SnapshotTable`. A
merge writes the new rows beside the old ones and publishes them in one step;
readers take the latest version of each record. A bucket is rewritten without
its outdated versions once more was added to it than it held, so the work of
many small merges stays in proportion to their rows. Because "latest version
wins" is idempotent, re-running a merge after a crash gives the same table as
running it once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.sources import tables
from loanlens.sources.snapshots import SnapshotTable

RULE_COL = "failed_rule"


@dataclass(frozen=True)
class Rule:
    """A named validity rule; ``broken`` is true on an invalid row."""

    name: str
    broken: Column


def _not_in(c: str, allowed: tuple, allow_null: bool = False) -> Column:
    x = F.col(c)
    bad = ~x.isin(*allowed)
    if allow_null:
        return x.isNotNull() & bad
    return x.isNull() | bad


def _negative(c: str) -> Column:
    return F.coalesce(F.col(c) < 0, F.lit(False))


def statement_rules() -> list[Rule]:
    """Rules for a card statement, in the order they are reported.

    A negative balance is a credit balance, which is valid.
    """
    return [
        Rule("negative_min_due", _negative("min_due")),
        Rule("negative_credit_limit", _negative("credit_limit")),
        Rule("missed_payment_not_0_1", _not_in("missed_payment", (0, 1))),
        Rule("dpd_bucket_unknown", _not_in("dpd_bucket", (0, 30, 60, 90))),
        Rule("label_not_0_1", _not_in("default_next_3m", (0, 1), allow_null=True)),
    ]


def loan_month_rules() -> list[Rule]:
    """Rules for a monthly instalment-loan record."""
    return [
        Rule("negative_principal", _negative("principal")),
        Rule("negative_sched_pmt", _negative("sched_pmt")),
        Rule("negative_actual_pmt", _negative("actual_pmt")),
        Rule("term_unknown", _not_in("term", (24, 36, 48))),
        Rule("missed_payment_not_0_1", _not_in("missed_payment", (0, 1))),
        Rule("dpd_bucket_unknown", _not_in("dpd_bucket", (0, 30, 60, 90))),
        Rule("label_not_0_1", _not_in("default_next_6m", (0, 1), allow_null=True)),
    ]


@dataclass(frozen=True)
class Feed:
    """What distinguishes one raw feed: its table, key, version and rules."""

    table: str
    key: str
    version: str
    rules: tuple[Rule, ...]


def statement_feed() -> Feed:
    return Feed("card_statements", "statement_id", "loaded_at", tuple(statement_rules()))


def loan_month_feed() -> Feed:
    return Feed("loan_months", "record_id", "loaded_at", tuple(loan_month_rules()))


def latest_versions(df: DataFrame, key: str, version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are copies, so any of them may be kept.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def tag_failed_rule(df: DataFrame, rules: tuple[Rule, ...] | list[Rule]) -> DataFrame:
    """Add ``failed_rule``: the first broken rule's name, or null if valid."""
    expr = F.lit(None).cast("string")
    for rule in reversed(list(rules)):
        expr = F.when(rule.broken, F.lit(rule.name)).otherwise(expr)
    return df.withColumn(RULE_COL, expr)


def curate(df: DataFrame, feed: Feed) -> DataFrame:
    """Latest version per key, tagged with its first broken rule."""
    return tag_failed_rule(latest_versions(df, feed.key, feed.version), feed.rules)


def valid_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col(RULE_COL).isNull()).drop(RULE_COL)


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col(RULE_COL).isNotNull())


def ingest_frame(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """Curated rows (valid latest versions) of a feed, as a lazy plan."""
    raw = tables.read_table(spark, base_dir, feed.table)
    return valid_rows(curate(raw, feed))


# ---------------------------------------------------------------------------
# Persistent curated state with bucketed upsert.


class CuratedStore:
    """Latest-version state of one feed under ``root``, with upsert.

    The state holds every latest version with its ``failed_rule``; ``curated``
    and ``quarantine`` are views of it. Rows lie in buckets of ``bucket_key``,
    the feed's key unless another column fixes where all versions of a record
    belong (a statement never changes its card).
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed, n_buckets: int | None = None,
                 schema: T.StructType | None = None, bucket_key: str | None = None) -> None:
        self.feed = feed
        self.schema = schema if schema is not None else tables.SCHEMAS[feed.table]
        tagged = T.StructType([*self.schema.fields, T.StructField(RULE_COL, T.StringType())])
        self.table = SnapshotTable(spark, root, tagged, bucket_key or feed.key, n_buckets)

    def state(self, buckets: list[int] | None = None) -> DataFrame:
        """Every latest version with its rule tag (empty before the first run), or those in some buckets."""
        manifest = self.table.manifest()
        rows = self.table.read(buckets, manifest)
        return latest_versions(rows, self.feed.key, self.feed.version) if manifest["added"] else rows

    def curated(self) -> DataFrame:
        return valid_rows(self.state())

    def quarantine(self) -> DataFrame:
        return quarantined_rows(self.state())

    def merge(self, batch: DataFrame) -> list[int]:
        """Upsert raw rows: the latest version per key wins, copies count once.

        Returns the buckets that ``batch`` touches.
        """
        touched = self.table.add(curate(batch.select([f.name for f in self.schema.fields]), self.feed))
        outgrown = self.table.outgrown()
        if outgrown:
            self.table.replace(self.state(outgrown), outgrown)
        return touched


def run_batch_ingest(spark: SparkSession, base_dir: str, feed: Feed, out_dir: str,
                     n_buckets: int | None = None) -> CuratedStore:
    """Batch job: read raw files, upsert them into the curated store."""
    store = CuratedStore(spark, out_dir, feed, n_buckets)
    store.merge(tables.read_table(spark, base_dir, feed.table))
    return store
