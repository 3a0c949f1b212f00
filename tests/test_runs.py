"""Runs over landed files: merges, restarts, stored fetches and publishing."""

import csv
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.sinks import exports
from tests.conftest import data_dir


def made_up_fetch(url):
    """A fetcher for tests: made-up responses, no network."""
    if url.endswith("group_3.json"):
        return 200, '{"provider_groups": [{"npi": [1000000005], "tin": {"type": "ein", "value": "x"}}]}', None
    return 404, None, "not found"


def test_merge_equals_newest_file_per_plan(spark, scratch):
    base = data_dir("sf0.01")
    merged = {r["plan_key"]: r["source_file"]
              for r in jobs.merge_latest_plan_rates(spark, base, f"{scratch}/m").collect()}
    latest = {r["plan_key"]: r["source_file"] for r in jobs.latest_file_per_plan(spark, base).collect()}
    assert merged == latest


def test_fetches_are_stored_and_not_repeated(spark, scratch):
    base = data_dir("sf0.001")
    store = f"{scratch}/fetches"
    first = jobs.fetch_remote_references(spark, base, store=store, fetch=made_up_fetch)
    n = first.count()
    again = jobs.fetch_remote_references(spark, base, store=store, fetch=made_up_fetch)
    assert again.count() == n
    assert spark.read.parquet(store).count() == n  # nothing fetched twice
    assert first.where("error is null").count() == first.where("http_status = 200").count()


def test_every_published_object_can_be_opened(spark, scratch):
    base = data_dir("sf0.001")
    codes = {r["billing_code"]: r["rate_rows"] for r in jobs.export_rates_by_code(spark, base).collect()}
    want = {f"mrf-output/in_network_{c}.csv": n for c, n in codes.items()} | {
        "mrf-output/provider_groups.csv": jobs.resolve_provider_groups(spark, base).count()}
    rates = Counter(tuple(r) for r in exports.rate_file_rows(jobs.flatten_rates(spark, base)).drop("code_key").collect())
    for keep_local in (True, False):  # the second run replaces the first one's objects
        got = jobs.publish_exports(spark, base, bucket_uri=f"file://{scratch}/bucket", keep_local=keep_local)
        assert {r["object_key"]: r["rows"] for r in got.collect()} == want
        read = Counter()
        for key, n in want.items():
            with open(f"{scratch}/bucket/{key}", newline="", encoding="utf-8") as fh:
                header, *rows = csv.reader(fh)
            assert len(rows) == n
            if header == list(exports.RATE_FILE_COLUMNS):
                read.update((int(r[0]), *r[1:]) for r in rows)
        assert read == rates
        found = [f"{folder}/{f}" for folder, _, files in os.walk(f"{scratch}/bucket") for f in files if not f.endswith(".crc")]
        assert len(found) == len(want)


def test_process_rate_files_counts_agree(spark, scratch):
    base = data_dir("sf0.001")
    per_file = jobs.process_rate_files(spark, base, f"{scratch}/run")
    first = Counter(tuple(r) for r in per_file.collect())
    totals = per_file.agg(*[F.sum(c).alias(c) for c in ("rate_rows", "provider_rows", "items")]).first()
    assert totals["rate_rows"] == jobs.flatten_rates(spark, base).count()
    assert totals["provider_rows"] == jobs.resolve_provider_groups(spark, base).count()
    assert totals["items"] == jobs.item_count(spark, base).first()["items"]
    # A rerun replaces its output, so its report is the same.
    again = jobs.process_rate_files(spark, base, f"{scratch}/run")
    assert Counter(tuple(r) for r in again.collect()) == first
