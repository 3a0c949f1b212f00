"""Known answers for a small hand-written rate document."""

from collections import Counter

import pytest

from pricelens import jobs
from tests import golden


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_provider_groups(spark, base):
    got = bag(jobs.resolve_provider_groups(spark, base),
              ["provider_group_id", "npi", "tin_type", "tin_value"])
    assert got == Counter([
        (1, "1000000001", "ein", "01-0000001"),
        (1, "1000000002", "ein", "01-0000001"),
        (1, "1000000001", "npi", "1000000001"),
        (1, "1000000001", "npi", "1000000001"),
        (2, "1000000003", "ein", "02-0000002"),
        (2, "0", "ein", "02-0000002"),
        (3, "1000000005", "ein", "03,0000003"),
    ])


def test_rates(spark, base):
    got = bag(jobs.flatten_rates(spark, base), [
        "provider_reference", "negotiated_rate", "billing_code", "billing_code_type",
        "negotiation_arrangement", "negotiated_type", "billing_class", "billing_code_modifier"])
    assert got == Counter([
        (1, 100.5, "99213", "CPT", "ffs", "negotiated", "professional", "26|TC"),
        (2, 100.5, "99213", "CPT", "ffs", "negotiated", "professional", "26|TC"),
        (1, 80.0, "99213", "CPT", "ffs", "percentage", "institutional", ""),
        (2, 80.0, "99213", "CPT", "ffs", "percentage", "institutional", ""),
        (2, 0.0, "99213", "CPT", "", "fee schedule", "", "25|"),
        (3, 1200.25, "0450", "RC", "bundle", "fee schedule", "institutional", ""),
        (4, 1200.25, "0450", "RC", "bundle", "fee schedule", "institutional", ""),
        (99, 1200.25, "0450", "RC", "bundle", "fee schedule", "institutional", ""),
    ])


def test_matching(spark, base):
    matched = jobs.match_rates_to_registry(spark, base)
    assert matched.count() == 13
    per_npi = Counter(r["npi"] for r in matched.collect())
    assert per_npi == {"1000000001": 4, "1000000002": 2, "1000000003": 6, "1000000005": 1}
    s = jobs.match_summary(spark, base).first()
    assert (s["rows"], s["npis"], s["group_ids"], s["groups"]) == (13, 4, 3, 3)
    assert jobs.match_provider_groups(spark, base).count() == 5
    rows = [r["npi"] for r in jobs.preview_matched_rates(spark, base).collect()]
    assert rows == sorted(rows) and len(rows) == 10


def test_reference_reports(spark, base):
    c = jobs.reference_counts(spark, base).first().asDict()
    assert c == {"local": 2, "remote": 2, "remote_resolved": 1, "failed": 1, "resolved": 3,
                 "invalid": 0}
    failures = jobs.fetch_failures(spark, base).collect()
    assert [(r["provider_group_id"], r["http_status"]) for r in failures] == [(4, 404)]
    st = jobs.provider_stats(spark, base).first()
    assert (st["references"], st["groups"], st["npis"], st["unique_npis"]) == (3, 5, 7, 5)
    assert round(st["groups_per_reference"], 2) == 1.67
    assert round(st["npis_per_group"], 2) == 1.40
    dist = {r["tin_type"]: (r["groups"], r["pct"]) for r in jobs.tin_type_distribution(spark, base).collect()}
    assert dist == {"ein": (4, 80.0), "npi": (1, 20.0)}


def test_item_reports_and_filters(spark, base):
    ic = jobs.item_count(spark, base).first().asDict()
    assert ic == {"items": 4, "items_without_rows": 1, "rate_rows": 8, "invalid": 0}
    assert jobs.filter_ffs(spark, base).count() == 5
    assert jobs.filter_negotiated_type(spark, base).count() == 6
    inline = jobs.flatten_inline_groups(spark, base).collect()
    assert [(r["npi"], r["negotiated_rate"]) for r in inline] == [("1000000004", 55.0)]


def test_export_round_trip(spark, base, scratch):
    got = bag(jobs.export_rates_by_code(spark, base, f"{scratch}/out"))
    assert got == Counter([("99213", 5), ("0450", 3)])
    again = bag(jobs.export_rates_by_code(spark, base, f"{scratch}/out"))
    assert again == got  # a rerun replaces, never adds
    doubled = bag(jobs.append_rates_rerun(spark, base, f"{scratch}/out"))
    assert doubled == Counter([("99213", 10), ("0450", 6)])
    flat = jobs.read_flat_csv(spark, base, f"{scratch}/flat")
    provider_rows = flat.where("table = 'provider_groups'").collect()
    assert ("3", "1000000005", "ein", "03,0000003") in {
        (str(r["id"]), r["text_1"], r["text_2"], r["text_3"]) for r in provider_rows}
    codes = {r["text_1"] for r in flat.where("table = 'rates'").collect()}
    assert codes == {"99213", "0450"}
