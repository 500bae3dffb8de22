"""CSV extracts with a header line, read into typed tables with unreadable lines set aside.

Fields may be quoted; a quote inside a quoted field is doubled, and a quoted field may hold line breaks. An empty field is null, a quoted
empty one is empty text. As a line break may belong to a field, a file is read by one task; large extracts should come as many files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import finite
from loanlens.session import materialized

#: The column that holds a line that does not fit the schema, as delivered.
REJECTED = "rejected_line"
_NEVER = "\u0001"  # no field says null by a word


def _options(line_sep: str) -> dict[str, str]:
    return {"header": "true", "multiLine": "true", "lineSep": line_sep, "quote": '"', "escape": '"', "nullValue": _NEVER, "emptyValue": "",
            "dateFormat": "yyyy-MM-dd", "enableDateTimeParsingFallback": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": REJECTED}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_sep: str = "\n") -> DataFrame:
    """The columns of ``schema``, found by header name, and ``rejected_line``.

    A column that the files lack is null; further columns are ignored. All files under ``path`` share one header. NaN and
    infinite numbers become null. A line with too few or too many fields, or with a value that does not fit its
    type, has only its ``rejected_line``.
    """
    options = _options(line_sep)
    header = spark.read.options(**options).csv(path).columns
    types = {f.name: f.dataType for f in schema.fields}
    in_file = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header] + [T.StructField(REJECTED, T.StringType())])
    rows = spark.read.options(**options).schema(in_file).csv(path)
    fits = F.col(REJECTED).isNull()

    def column(f: T.StructField):
        if f.name not in header:
            return F.lit(None).cast(f.dataType).alias(f.name)
        value = finite(f.name) if f.dataType == T.DoubleType() else F.col(f.name)
        return F.when(fits, value).alias(f.name)

    return rows.select(*map(column, schema.fields), REJECTED)


def load_csv_extracts(spark: SparkSession, files: dict[str, str], schema: T.StructType, out_dir: str, line_sep: str = "\n") -> DataFrame:
    """Read one extract per period and write ``out_dir/<period>/rows`` and ``out_dir/<period>/rejected``; returns the rows of all periods.

    ``files`` names the CSV path of each period. Every file is parsed once.
    """
    loaded = []
    for period, path in files.items():
        folder = os.path.join(out_dir, period)
        parsed = materialized(read_csv(spark, path, schema, line_sep), folder, "parsed")
        materialized(parsed.filter(F.col(REJECTED).isNotNull()).select(REJECTED), folder, "rejected")
        loaded.append(materialized(parsed.filter(F.col(REJECTED).isNull()).drop(REJECTED), folder, "rows"))
    out = loaded[0]
    for more in loaded[1:]:
        out = out.unionByName(more)
    return out
