"""Delimited text read back value by value."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from sylvan.sources import read_delimited

# Labels made up for the test: each holds something that delimited text treats specially.
LABELS = ["a,b", 'say "x"', "two\nlines", "  spaced ", "", "NA", "back\\slash", "#1", "\u00e9"]


@pytest.fixture()
def folder(spark, tmp_path):
    rows = [(label, None if i % 3 == 0 else i / 7, float(i), None, "x" if i else "NA") for i, label in enumerate(LABELS)]
    made = spark.createDataFrame(rows, "`Row.Name` string, part double, whole double, absent double, kind string")
    path = str(tmp_path / "text")
    (made.repartition(3).write.option("header", True).option("quoteAll", True).option("escape", '"').option("nullValue", "NA")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path, rows


def test_types_come_from_the_values(spark, folder):
    path, rows = folder
    df = read_delimited(spark, path)
    assert df.dtypes == [("row_name", "string"), ("part", "double"), ("whole", "double"), ("absent", "double"), ("kind", "string")]
    assert sorted(map(tuple, df.collect()), key=lambda r: r[2]) == rows


def test_declared_types_win(spark, folder):
    path, rows = folder
    schema = StructType.fromDDL("row_name string, part double, whole string, absent int, kind string")
    df = read_delimited(spark, path, schema=schema)
    assert [t for _, t in df.dtypes] == ["string", "double", "string", "int", "string"]
    assert {r.row_name for r in df.collect()} == set(LABELS)
