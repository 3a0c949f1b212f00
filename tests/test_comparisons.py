"""Comparisons of plans, networks and markets against plain Python on rows built here."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from tests.conftest import data_dir

RATE = ("source_file string, provider_reference bigint, negotiated_rate double, billing_code string, "
        "billing_code_type string, negotiation_arrangement string, negotiated_type string, billing_class string, "
        "billing_code_modifier string")
PROVIDER = "source_file string, provider_group_id bigint, npi string, tin_type string, tin_value string"
LANDING = ("landing_id bigint, source_file string, reporting_entity_name string, plan_id string, "
           "last_updated_on string, landed_at timestamp")


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up files of three plans over four months: rates, providers and landings."""
    rng = random.Random(4)
    files = {f"{plan}{month}": (plan, date(2026, month, 1)) for plan in "abc" for month in (9, 10, 11, 12)}
    rates = [(f, rng.randint(1, 4), float(rng.choice([0, 10, 20, 30])), rng.choice("xy"), "CPT", "ffs",
              rng.choice(["negotiated", "negotiated", "percentage"]), "", "") for f in files for _ in range(12)]
    providers = [(f, g, str(rng.randint(1, 6)), "ein", str(rng.randint(1, 2))) for f in files for g in range(1, 5)
                 for _ in range(2)]
    landed = [(i, f, "Insurer", plan, str(day), None) for i, (f, (plan, day)) in enumerate([*files.items()] * 2)]
    landed.append((99, "undated", "Insurer", "a", "soon", None))
    return {
        "files": files, "rates": rates, "providers": sorted(set(providers)),
        "rates_df": spark.createDataFrame(rates, RATE), "providers_df": spark.createDataFrame(providers, PROVIDER),
        "landed": spark.createDataFrame(landed, LANDING),
    }


def npi_rows(t):
    groups = defaultdict(list)
    for f, g, npi, *_ in t["providers"]:
        groups[f, g].append(npi)
    return [(f, npi, r, (npi, code, kind, how, cls, mod)) for f, g, r, code, kind, _, how, cls, mod in t["rates"]
            for npi in groups[f, g]]


def test_missing_values_stay_null(spark):
    base = data_dir("odd")
    kept = jobs.flatten_rates_keep_nulls(spark, base)
    filled = kept.na.fill(0).na.fill("")
    plain = jobs.flatten_rates(spark, base)
    assert kept.where("negotiated_rate IS NULL").count() > 0
    assert filled.exceptAll(plain).isEmpty() and plain.exceptAll(filled).isEmpty()


def test_prices_for_codes_is_the_full_match_filtered(spark):
    base = data_dir("sf0.001")
    matched = jobs.match_rates_to_registry(spark, base)
    code, npi = matched.groupBy("billing_code", "npi").count().orderBy(F.desc("count"), "billing_code", "npi").first()[:2]
    chosen = jobs.prices_for_codes(spark, base, [code, code, "unknown"], [npi])
    want = matched.where((F.col("billing_code") == code) & (F.col("npi") == npi))
    assert not want.isEmpty()
    assert chosen.exceptAll(want).isEmpty() and want.exceptAll(chosen).isEmpty()


def test_summaries_equal_those_of_the_joined_rows(spark):
    base = data_dir("sf0.001")
    matched, joined = jobs.match_rates_to_registry(spark, base), jobs.npi_rates(spark, base)
    assert tuple(jobs.match_summary(spark, base).first()) == tuple(matched.agg(
        F.count(F.lit(1)), F.count_distinct("npi"), F.count_distinct("provider_group_id"),
        F.count_distinct("source_file", "provider_group_id")).first())
    key = ["npi", "billing_code", "billing_code_type", "negotiated_type"]
    want = joined.groupBy(*key).agg(F.count(F.lit(1)), F.min("negotiated_rate"), F.max("negotiated_rate"),
                                    F.count_distinct("source_file"))
    got = jobs.provider_rate_range(spark, base).select(*key, "rate_rows", "min_rate", "max_rate", "documents")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    counts = joined.groupBy("npi").count().orderBy(F.desc("count"), "npi").limit(100)
    assert [tuple(r)[1:] for r in jobs.approx_top_npis_by_rate_rows(spark, base).orderBy("rank").collect()] == [
        tuple(r) for r in counts.collect()]


def test_shared_groups_name_the_first_copy(spark, scratch):
    rows = [tuple(r) for r in jobs.shared_provider_groups(spark, data_dir("sf0.001"), scratch).collect()]
    distinct = spark.read.parquet(f"{scratch}/distinct")
    assert distinct.count() == distinct.select("tin_type", "tin_value", "npis").distinct().count()
    copies = Counter(r[6:] for r in rows)
    assert all(r[5] == copies[r[6:]] and r[6:] <= r[:3] for r in rows) and len(copies) == distinct.count()


def test_stream_quarantine_equals_batch(spark, scratch):
    base = data_dir("odd")
    want = Counter(map(tuple, jobs.quarantine_bad_elements(spark, base).drop("reason").collect()))
    for _ in range(2):  # the second run restarts on the same store
        got = jobs.stream_quarantine_elements(spark, base, scratch).drop("reason")
        assert Counter(map(tuple, got.collect())) == want


def test_plan_export_reads_back(spark, scratch):
    base = data_dir("sf0.001")
    written = jobs.export_rates_by_plan(spark, base, scratch)
    back = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(scratch)
    assert back.count() == written.agg(F.sum("rate_rows")).first()[0]
    assert back.columns[:3] == ["source_file", "provider_reference", "negotiated_rate"]
