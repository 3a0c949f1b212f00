"""Exact decoding, checks that stop a run, and stores that keep what they were given."""

import json

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.functions import format_rate
from pricelens.functions.json_values import is_json_object
from pricelens.sources import elements
from tests.conftest import data_dir


def test_only_one_json_object_counts(spark):
    # Made-up, deliberately malformed texts.
    texts = {'{"a": 1}': True, '\n {"a": 1}\t': True, "{}": True, '{"a": 1} x': False, '{"a": 1}{"b": 2}': False,
             '{"a": 1}, {"b": 2}': False, "{'a': 1}": False, '{"a": NaN}': False, "[1]": False, '{"a": ': False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", is_json_object(F.col("t"))).collect()} == texts


def test_numeric_billing_code_keeps_its_text(spark):
    rows = [("f", i, '{"Billing_Code": %s, "negotiated_rates": []}' % c) for i, c in enumerate(["450.0", "1.50", "4.5e2", '"007"', "99"])]
    df = spark.createDataFrame(rows, "source_file string, idx bigint, element string")
    got = [r["billing_code"] for r in elements.valid_items(df).orderBy("idx").collect()]
    assert got == ["450.0", "1.50", "4.5e2", "007", "99"]


def test_code_of_an_item_is_not_that_of_a_bundled_one(spark):
    rows = [("f", 0, '{"bundled_codes": [{"billing_code": 111}], "billing_code": 4.5e2, "negotiated_rates": []}'),
            ("f", 1, '{"billing_code": 222.0, "bundled_codes": [{"billing_code": 111}], "negotiated_rates": []}')]
    df = spark.createDataFrame(rows, "source_file string, idx bigint, element string")
    assert [r["billing_code"] for r in elements.valid_items(df).orderBy("idx").collect()] == ["4.5e2", "222.0"]


def test_repeated_keys_leave_elements_valid(spark):
    rows = [("f", 0, '{"provider_group_id": 1, "x": 1, "x": 2, "location": "a", "location": "b"}')]
    refs = elements.parse_references(spark.createDataFrame(rows, "source_file string, idx bigint, element string"))
    assert [(r["valid"], r["ref"]["provider_group_id"]) for r in refs.collect()] == [(True, 1)]


def test_rate_text_is_the_exact_value_rounded(spark):
    """Seven-decimal rates that end in 5 lie just above or below the middle, never on it."""
    rates = [k / 1e7 for k in range(5, 10_000_000, 1_990)] + [0.5 ** k for k in range(1, 60)] + [0.99999949999, 1 - 2 ** -53]
    got = spark.createDataFrame([(r,) for r in rates], "r double").select(format_rate(F.col("r"))).collect()
    assert [t for t, in got] == [f"{r:.6f}" for r in rates]


def test_long_npi_list(spark):
    text = json.dumps({"npi": [1000000000 + i for i in range(20_000)]})
    assert elements.raw_npi_values(spark.createDataFrame([(text,)], "t string"), "t").count() == 20_000


def test_large_rates_are_exact(spark):
    rates = [50000000000.3, 0.0078125, 80.0, 0.0, -1.5, 123456789.123456789, 1e22]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rates)], "i int, r double")
    assert [r[0] for r in df.orderBy("i").select(format_rate(F.col("r"))).collect()] == [f"{r:.6f}" for r in rates]


def test_strict_validation_fails_the_run(spark):
    assert jobs.validate_documents_strict(spark, data_dir("sf0.001")).where("not ok").count() > 0
    with pytest.raises(Exception, match="failed validation"):
        jobs.validate_documents_strict(spark, data_dir("sf0.001"), strict=True).collect()
