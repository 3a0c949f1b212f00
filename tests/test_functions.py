"""Column functions on small rows built here, odd values included."""

import datetime as dt
import re

from pyspark.sql import functions as F

from pricelens.functions import (
    clean_text,
    clean_text_list,
    format_rate,
    join_modifiers,
    npi_text,
)


def test_npi_text(spark):
    raw = ["1.000000001e9", "1000000001.0", '"0012"', "2.5", "3.5", "true", "null", '" 12 "', "0"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(npi_text(F.parse_json("raw"))).collect()]
    assert got == ["1000000001", "1000000001", "0012", "2", "4", "true", None, " 12 ", "0"]


def test_clean_text(spark):
    df = spark.createDataFrame([("null",), (" null ",), ("\ta\n",), ("<nil>",), (" b ",), (None,)], "s string")
    got = [r[0] for r in df.select(clean_text(F.col("s"))).collect()]
    assert got == ["", "null", "a", "", "b", None]


def test_clean_text_list(spark):
    df = spark.createDataFrame([(None,), ([" a ", "", "<nil>", None, "b"],)], "a array<string>")
    got = [r[0] for r in df.select(clean_text_list(F.col("a"))).collect()]
    assert got == [[], ["a", "b"]]


def test_join_modifiers(spark):
    df = spark.createDataFrame([(None,), (["25", None],), (["26", "TC"],), ([],)], "a array<string>")
    assert [r[0] for r in df.select(join_modifiers(F.col("a"))).collect()] == ["", "25|", "26|TC", ""]


def test_format_rate(spark):
    df = spark.createDataFrame([(0.0078125,), (80.0,), (0.0,), (-1.5,), (2.675,), (1e20,)], "r double")
    got = [r[0] for r in df.select(format_rate(F.col("r"))).collect()]
    # Ties round to even on the exact binary value (2.675 is just below 2.675).
    assert got == ["0.007812", "80.000000", "0.000000", "-1.500000", "2.675000",
                   "100000000000000000000.000000"]


def test_rate_text_is_compiled(spark):
    """The JVM interprets methods of more than 8,000 bytes, about ten times slower."""
    text = spark.range(10).select(format_rate(F.col("id") / 3).alias("t"))
    code = text._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    assert 0 < max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)) < 8_000
