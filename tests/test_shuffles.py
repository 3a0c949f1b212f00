"""Rows per provider, of which there are many times more than rates, are moved as little as possible."""

import json
import os

from pricelens import jobs
from pricelens.operators import  reports
from tests.conftest import data_dir

RATE = ("source_file string, provider_reference bigint, negotiated_rate double, billing_code string, billing_code_type string, "
        "negotiated_type string, billing_class string, billing_code_modifier string")
PROVIDER = "source_file string, provider_group_id bigint, npi string, tin_type string, tin_value string"


def shuffles_after(df, step):
    """How many times rows are shuffled after the last step of the plan that has ``step`` in its name."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[:plan.index(step)].count("Exchange ")


def rates_and_providers(spark):
    return (spark.createDataFrame([("f", 1, 5.0, "A", "CPT", "negotiated", "professional", ""),
                                   ("f", 1, 7.0, "A", "CPT", "negotiated", "professional", "")], RATE),
            spark.createDataFrame([("f", 1, n, "ein", "1") for n in "xyz"], PROVIDER))


def matched(spark):
    return spark.createDataFrame([(n, "CA", "T", r, "A", "CPT", "negotiated") for n in "xy" for r in (1.0, 2.0, 6.0)],
                                 "npi string, state string, taxonomy_code string, negotiated_rate double, billing_code string, "
                                 "billing_code_type string, negotiated_type string")


def test_rates_by_taxonomy_shuffle_matched_rows_by_their_key_only(spark):
    got = reports.rates_by_taxonomy(matched(spark))
    assert shuffles_after(got, "SortMergeJoin") == 0
    assert "rangepartitioning" not in got._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[4:] for r in got.collect()] == [(6, 2, 1.0, 6.0, 2.0)]


def test_rates_by_state_shuffle_matched_rows_by_their_key_only(spark):
    got = reports.rates_by_state(matched(spark))
    assert "rangepartitioning" not in got._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[4:] for r in got.collect()] == [(6, 2, 2.0)]


def test_rate_range_shuffles_rows_per_provider_once(spark):
    got = reports.provider_rate_range(*rates_and_providers(spark))
    assert shuffles_after(got, "SortMergeJoin") == 1
    assert {(r["npi"], r["min_rate"], r["max_rate"]) for r in got.collect()} == {(n, 5.0, 7.0) for n in "xyz"}


def test_staged_files_lie_in_few_parts(spark, scratch):
    jobs.resume_staging_after_stop(spark, data_dir("sf0.01"), f"{scratch}/store")
    folders = [[f for f in os.listdir(d.path) if f.endswith(".parquet")] for d in os.scandir(f"{scratch}/store/rates") if d.is_dir()]
    # Each step has eight tasks; a file lies in one of them, or in a few if it is large.
    assert sum(map(len, folders)) < 3 * len(folders)


def test_unknown_ids_are_counted_from_one_pass_over_the_rates(spark):
    rates = spark.createDataFrame([("f", 1), ("f", 2), ("f", 2), ("f", 3), ("g", 1)], "source_file string, provider_reference bigint")
    known = spark.createDataFrame([("f", 1), ("f", 1), ("g", 1), ("g", 2)], "source_file string, provider_group_id bigint")
    got = reports.unknown_provider_references(rates, known)
    assert got._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 2
    assert [tuple(r) for r in got.collect()] == [("f", 3, 2, 4)]


def test_price_lists_are_compared_without_moving_their_rates_again(spark, scratch):
    def item(code, rate, ids):
        price = {"negotiated_rate": rate, "negotiated_type": "negotiated"}
        return json.dumps({"billing_code": code, "negotiated_rates": [{"provider_references": ids, "negotiated_prices": [price]}]})

    spark.createDataFrame([("f", 0, item("A", 5, [1, 2, 3])), ("f", 1, item("B", 7, [1, 2])), ("f", 2, item("B", 7, [2]))],
                          "source_file string, idx bigint, element string").write.parquet(f"{scratch}/in/item_elements.parquet")
    got = jobs.shared_price_lists(spark, f"{scratch}/in", f"{scratch}/out")
    assert "billing_code" not in got._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in got.collect()} == {("f", 1, 2, 2, "f", 1), ("f", 2, 2, 2, "f", 1), ("f", 3, 1, 1, "f", 3)}
    assert spark.read.parquet(f"{scratch}/out/distinct").count() == 3


def test_rate_statistics_need_no_row_per_provider_id(spark):
    key = ("A", "CPT", "negotiated")
    prices = spark.createDataFrame([("f", *key, 5.0, [1, 2, 2]), ("f", *key, 8.0, [2, None]), ("g", *key, 0.0, [1])],
                                   "source_file string, billing_code string, billing_code_type string, negotiated_type string, "
                                   "negotiated_rate double, ids array<bigint>")
    got = reports.rate_stats_by_code(prices)
    # Only the distinct providers are taken from single ids, which are moved as lists.
    assert got._jdf.queryExecution().executedPlan().toString().count("Generate explode(ids") == 1
    assert [tuple(r)[3:] for r in got.collect()] == [(6, 0.0, 8.0, 31 / 6, 5.0, 4)]
