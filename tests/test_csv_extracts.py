"""CSV extracts come back exactly, and lines that do not fit are set aside. All rows are made up."""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

from loanlens.sources.csv_extracts import load_csv_extracts, read_csv
from tests.conftest import rows_of

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("x", T.DoubleType()),
                       T.StructField("n", T.IntegerType()), T.StructField("at", T.DateType()), T.StructField("target", T.IntegerType())])
TEXTS = ["plain", " outer ", "a,b", 'say "hi"', "back\\slash\\", "two\nlines", "carriage\rreturn", "", None, "Ünï ß 名", '"', "\\\"", "'", "NaN", "null", "#no comment"]


def _field(value) -> str:
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def test_every_value_comes_back_exactly(spark, tmp_path):
    numbers = [0.1, 1e-300, 123456789.123456789, -0.0, 5e-324, 1.7976931348623157e308, 2.0 ** 53 + 2, None]
    rows = [(i, t, numbers[i % 8], i - 3, datetime.date(1999, 12, 31)) for i, t in enumerate(TEXTS)]
    lines = [f"{_field(t)},{'' if x is None else repr(x)},{i},1999-12-31,{n},extra" for i, t, x, n, _ in rows]
    (tmp_path / "a.csv").write_bytes(("name,x,id,at,n,more\n" + "\n".join(lines) + "\n").encode())  # another order, no target
    got = read_csv(spark, str(tmp_path / "a.csv"), SCHEMA).collect()
    assert sorted(map(tuple, got)) == [(i, t, x, n, d, None, None) for i, t, x, n, d in rows]


def test_lines_that_do_not_fit_are_kept_whole(spark, tmp_path):
    good = ["1,a,1.5,2,2024-01-31,0", "2,b,NaN,,2024-01-31,", "3,c,-Infinity,3,,1", "4,d,Infinity,3,,1"]
    bad = ["x1,a,1.5,2,2024-01-31,0", "5,a,one,2,2024-01-31,0", "6,a,1.5,2.5,2024-01-31,0", "7,a,1.5,2,31.01.2024,0", "8,a,1.5", "9,a,1.5,2,2024-01-31,0,7,8",
           '10,"a, b",1.5,2,2024-02-31,0']
    for name, lines in {"baseline": good + bad, "current": bad[:1] + good}.items():
        (tmp_path / f"{name}.csv").write_text("id,name,x,n,at,target\n" + "\n".join(lines) + "\n")
    out = load_csv_extracts(spark, {p: str(tmp_path / f"{p}.csv") for p in ("baseline", "current")}, SCHEMA, str(tmp_path / "out"))
    day = datetime.date(2024, 1, 31)
    expected = [(1, "a", 1.5, 2, day, 0), (2, "b", None, None, day, None), (3, "c", None, 3, None, 1), (4, "d", None, 3, None, 1)]
    assert rows_of(out) == sorted(expected * 2)
    assert rows_of(spark.read.parquet(str(tmp_path / "out" / "baseline" / "rejected"))) == sorted((line,) for line in bad)
    assert rows_of(spark.read.parquet(str(tmp_path / "out" / "current" / "rows"))) == expected


def test_a_file_with_only_a_header_has_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n")
    assert read_csv(spark, str(tmp_path / "a.csv"), SCHEMA).count() == 0
