"""Declared schemas of the raw portfolio extracts and their readers.

Extracts are always read with these schemas, never inferred. A column that a
file lacks reads as null; the input checks report it.
Parquet scans keep column pruning and filter pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CARD_STATEMENTS = _schema(
    ("statement_id", _L), ("account_id", _L), ("card_id", _L),
    ("statement_date", _DATE), ("product", _S), ("channel", _S),
    ("risk_band", _S), ("credit_limit", _D), ("balance", _D), ("min_due", _D),
    ("paid_amount", _D), ("missed_payment", _I), ("dpd_bucket", _I),
    ("default_next_3m", _I), ("loaded_at", _TS), ("source_file", _S),
    ("collector_note", _S),
)

LOAN_MONTHS = _schema(
    ("record_id", _L), ("loan_id", _L), ("as_of_date", _DATE), ("term", _I),
    ("channel", _S), ("risk_band", _S), ("principal", _D), ("sched_pmt", _D),
    ("actual_pmt", _D), ("missed_payment", _I), ("dpd_bucket", _I),
    ("default_next_6m", _I), ("loaded_at", _TS),
)

LOAN_BOOK = _schema(
    ("loan_id", _L), ("written_date", _DATE), ("dataset_split", _S),
    ("segment", _S), ("channel", _S), ("region_code", _S), ("employment", _S),
    ("exposure", _D), ("apr", _D), ("bureau_score", _D), ("dti", _D),
    ("income", _D), ("age_months", _I), ("inquiries_6m", _I),
    ("delinquencies_24m", _I), ("revolving_util", _D), ("champion_score", _D),
    ("challenger_score", _D), ("bad_flag", _I),
)

OFFERS = _schema(
    ("offer_id", _L), ("offered_at", _TS), ("product", _S), ("channel", _S),
    ("apr", _D), ("p_hat", _D), ("take_up", _I),
)

APPLICATIONS = _schema(
    ("application_id", _L), ("cohort", _S), ("applied_date", _DATE),
    ("bureau_score", _D), ("revolving_util", _D), ("income", _D), ("dti", _D),
    ("age_months", _I), ("inquiries_6m", _I), ("region_code", _S),
    ("employment", _S), ("housing", _S), ("prediction", _D), ("target", _I),
)

APR_RANGES = _schema(("range_name", _S), ("min_apr", _D), ("max_apr", _D))

SCHEMAS: dict[str, T.StructType] = {
    "card_statements": CARD_STATEMENTS,
    "loan_months": LOAN_MONTHS,
    "loan_book": LOAN_BOOK,
    "offers": OFFERS,
    "applications": APPLICATIONS,
    "apr_ranges": APR_RANGES,
}


#: Parquet bytes that a stream takes in at once. Each batch has fixed costs, so small files that have piled up are read together.
BATCH_BYTES = 256 << 20


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The same extract read as a stream of arriving files.

    The file source watches a pattern rather than one path, so it picks up the
    extract whether it is a single file or a folder that new files land in. A
    micro-batch takes the files that have arrived, up to ``BATCH_BYTES``, or
    up to ``max_files_per_trigger`` of them if that is given.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(SCHEMAS[name]).option(limit[0], str(limit[1]))
    return reader.parquet(table_path(base_dir, name) + "*")
