"""Networks, price lists, publishing rules and provider counts against plain Python on landed tables."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.plans import rollups
from tests import model
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def providers(base):
    """(source_file, npi, tin_type, tin_value) of every resolved provider row."""
    return [(r[0], *r[-3:]) for r in model.provider_rows(base)]


def test_plan_network_overlap(spark, base):
    networks = defaultdict(set)
    plans = defaultdict(set)
    for r in jobs.latest_file_per_plan(spark, base).collect():
        plans[r["source_file"]].add(r["plan_key"])
    for f, npi, *_ in providers(base):
        for plan in plans.get(f, ()):
            networks[plan].add(npi)
    want = {}
    for a in networks:
        others = set().union(*[networks[b] for b in networks if b != a])
        for b in networks:
            if a != b and networks[a] & networks[b]:
                kept = len(networks[a] & networks[b])
                want[a, b] = (len(networks[a]), kept, kept / len(networks[a]), len(networks[a] - others))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.plan_network_overlap(spark, base).collect()} == want


def test_tax_id_names(spark, base):
    members, names = defaultdict(set), defaultdict(set)
    for _, npi, _, tin in providers(base):
        if digits := re.sub("[^0-9]", "", tin):
            members[digits].add(npi)
    for r in model.rows(base, "npi_registry"):
        if name := " ".join((r["provider_organization_name"] or "").upper().split()):
            names[r["npi"]].add(name)
    want = {}
    for tax_id, npis in members.items():
        bearers = Counter(n for npi in npis for n in names[npi])
        name = min(bearers, key=lambda n: (-bearers[n], n), default=None)
        want[tax_id] = (name, bearers[name], len(bearers) if name else 0, len(npis))
    assert {r["tax_id"]: tuple(r)[1:] for r in jobs.tax_id_names(spark, base).collect()} == want


def test_shared_price_lists(spark, base, scratch):
    lists = defaultdict(set)
    for r in jobs.flatten_rates(spark, base).collect():
        lists[r["source_file"], r["provider_reference"]].add(tuple(r)[2:])
    holders = defaultdict(list)
    for holder, prices in lists.items():
        holders[frozenset(prices)].append(holder)
    want = {h: (len(p), len(holders[frozenset(p)]), *min(holders[frozenset(p)])) for h, p in lists.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.shared_price_lists(spark, base, scratch).collect()} == want
    stored = defaultdict(set)
    for r in spark.read.parquet(f"{scratch}/distinct").collect():
        stored[r["source_file"], r["provider_reference"]].add(tuple(r)[2:])
    assert dict(stored) == {min(h): set(p) for p, h in holders.items()}


def is_date(text):
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.A)) and bool(datetime.strptime(text, "%Y-%m-%d"))
    except ValueError:
        return False


def test_publishing_rules(spark, base):
    found = defaultdict(list)
    for (f, idx), item in model.valid_items(base)[0].items():
        def check(rule, broken):
            found[f, rule].append((idx, broken))

        check("arrangement", item.get("negotiation_arrangement") not in ("ffs", "bundle", "capitation"))
        check("code", any(item.get(k) in (None, "") for k in ("billing_code", "billing_code_type")))
        for block in item.get("negotiated_rates") or []:
            check("providers", not block.get("provider_references") and not block.get("provider_groups"))
            for p in block.get("negotiated_prices") or []:
                check("rate", p.get("negotiated_rate") is None)
                check("type", p.get("negotiated_type") not in ("negotiated", "derived", "fee schedule", "percentage", "per diem"))
                check("class", p.get("billing_class") not in ("professional", "institutional", "both"))
                check("service_code", p.get("billing_class") == "professional" and not p.get("service_code"))
                check("expiration", not is_date(p.get("expiration_date")))
    want = {k: (len(v), sum(b for _, b in v), min((i for i, b in v if b), default=None)) for k, v in found.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.publishing_rule_report(spark, base).collect()} == want


def test_provider_counts(spark, base, scratch):
    insurers, months = defaultdict(set), {}
    for r in jobs.manifest.landings(spark.read.parquet(f"{base}/mrf_files.parquet")).collect():
        insurers[r["source_file"]].add((r["reporting_entity_name"] or "").strip().lower())
        if r["doc_date"]:
            months[r["source_file"]] = max(months.get(r["source_file"], date.min), r["doc_date"].replace(day=1))
    registry = {r["npi"] for r in model.rows(base, "npi_registry")}
    sets = defaultdict(lambda: [set(), set(), set(), set()])
    for f, npi, kind, tin in providers(base):
        for insurer in insurers[f] if f in months else ():
            for key in ((insurer, months[f]), (insurer, None), (None, months[f]), (None, None)):
                for held, value in zip(sets[key], (f, npi, npi if npi in registry else None, (kind, tin))):
                    held.add(value)
    want = {k: (len(d), len(n), len(r - {None}), len(t)) for k, (d, n, r, t) in sets.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.provider_count_rollup(spark, base, scratch).collect()} == want


def test_a_new_month_leaves_the_stored_ones_alone(spark, scratch):
    base = data_dir("sf0.001")
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    files = read("mrf_files")
    last = rollups.document_insurers(files).agg(F.max("month")).first()[0]
    earlier = files.join(rollups.document_insurers(files).where(F.col("month") < last), "source_file", "left_semi")
    rollups.update_members(spark, earlier, read("ref_elements"), read("ref_fetches"), scratch)
    before = rollups.update_members(spark, earlier, read("ref_elements"), read("ref_fetches"), scratch).log().count()
    table = rollups.update_members(spark, files, read("ref_elements"), read("ref_fetches"), scratch)
    assert table.log().count() == before + 1  # only the last month was read and written
    whole = jobs.provider_count_rollup(spark, base).collect()
    assert Counter(rollups.provider_count_rollup(table.read(), read("npi_registry")).collect()) == Counter(whole)
