"""The Spark jobs against a plain-Python statement of the same rules."""

from collections import Counter

import pytest

from pricelens import jobs
from tests import model
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("name", FOLDERS)
def test_flatten_rates(spark, name):
    base = data_dir(name)
    assert bag(jobs.flatten_rates(spark, base)) == model.flatten_rates(base)


@pytest.mark.parametrize("name", FOLDERS)
def test_invalid_elements(spark, name):
    base = data_dir(name)
    got = {(r["section"], r["source_file"], r["idx"]) for r in jobs.quarantine_bad_elements(spark, base).collect()}
    _, bad_items = model.valid_items(base)
    _, bad_refs = model.valid_refs(base)
    want = {("in_network", *k) for k in bad_items} | {("provider_references", *k) for k in bad_refs}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_resolve_provider_groups(spark, name):
    base = data_dir(name)
    assert bag(jobs.resolve_provider_groups(spark, base)) == model.provider_rows(base)


@pytest.mark.parametrize("name", FOLDERS)
def test_item_count(spark, name):
    base = data_dir(name)
    row = jobs.item_count(spark, base).first()
    items, bad = model.valid_items(base)
    assert row["items"] == len(items)
    assert row["invalid"] == len(bad)
    assert row["rate_rows"] == sum(model.flatten_rates(base).values())


def test_rate_stats_by_code(spark):
    import statistics
    from collections import defaultdict

    base = data_dir("sf0.001")
    groups, providers = defaultdict(list), defaultdict(set)
    for row, n in model.flatten_rates(base).items():
        sf, pr, rate, code, ctype, _, ntype, _, _ = row
        groups[(code, ctype, ntype)].extend([rate] * n)
        providers[(code, ctype, ntype)].add((sf, pr))
    got = {(r["billing_code"], r["billing_code_type"], r["negotiated_type"]): r
           for r in jobs.rate_stats_by_code(spark, base).collect()}
    assert set(got) == set(groups)
    for k, rates in groups.items():
        r = got[k]
        assert r["rate_rows"] == len(rates)
        assert r["min_rate"] == min(rates) and r["max_rate"] == max(rates)
        assert abs(r["mean_rate"] - statistics.fmean(rates)) < 1e-6 * max(1.0, abs(r["mean_rate"]))
        assert r["median_rate"] == statistics.median(rates)
        assert r["providers"] == len(providers[k])


def test_npi_rates_and_match(spark):
    base = data_dir("sf0.001")
    providers = set(model.provider_rows(base))
    by_ref = {}
    for sf, gid, npi, tt, tv in providers:
        by_ref.setdefault((sf, gid), []).append((npi, tt, tv))
    want = Counter()
    for row, n in model.flatten_rates(base).items():
        for npi, tt, tv in by_ref.get((row[0], row[1]), []):
            want[(row[0], row[1], npi, tt, tv, *row[2:])] += n
    assert bag(jobs.npi_rates(spark, base)) == want


def test_approximate_statistics_within_bounds(spark):
    import math
    from collections import defaultdict

    base = data_dir("sf0.01")
    groups = defaultdict(list)
    for row, n in model.flatten_rates(base).items():
        groups[(row[3], row[4], row[6])].extend([row[2]] * n)
    for r in jobs.approx_rate_quantiles_by_code(spark, base).collect():
        rates = sorted(groups[(r["billing_code"], r["billing_code_type"], r["negotiated_type"])])
        n = len(rates)
        assert r["rate_rows"] == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            k = math.ceil(q * n)
            lo, hi = max(1, k - tol), min(n, k + tol)
            assert rates[lo - 1] <= v <= rates[hi - 1]
    exact = Counter()
    npis = defaultdict(set)
    for row in jobs.npi_rates(spark, base).collect():
        npis[(row["billing_code"], row["billing_code_type"])].add(row["npi"])
    for r in jobs.approx_distinct_npis_by_code(spark, base).collect():
        true = len(npis[(r["billing_code"], r["billing_code_type"])])
        if true < 100:
            assert r["npis"] == true
        else:
            assert abs(r["npis"] - true) <= 0.05 * true


def test_sample_is_a_reproducible_sub_bag(spark):
    import math

    base = data_dir("sf0.001")
    full = bag(jobs.flatten_rates(spark, base))
    n = sum(full.values())
    one = bag(jobs.sample_rate_audit(spark, base, fraction=0.05, seed=3))
    two = bag(jobs.sample_rate_audit(spark, base, fraction=0.05, seed=3))
    assert one == two
    assert not (one - full)
    assert abs(sum(one.values()) - n * 0.05) <= 4 * math.sqrt(n * 0.05) + 10


def test_rate_model_beats_the_mean_on_held_out_rows(spark):
    from pyspark.sql import functions as F

    base = data_dir("sf0.001")
    scored = jobs.rate_prediction_model(spark, base)
    errs = scored.select(
        F.avg((F.log1p("negotiated_rate") - F.log1p("predicted_rate")) ** 2).alias("model"),
    ).first()["model"]
    mean = scored.select(F.avg(F.log1p("negotiated_rate"))).first()[0]
    base_err = scored.select(F.avg((F.log1p("negotiated_rate") - F.lit(mean)) ** 2)).first()[0]
    assert errs < base_err


def test_reference_reports(spark):
    from collections import defaultdict

    base = data_dir("odd")
    refs, _ = model.valid_refs(base)
    # Provider ids defined by several documents.
    per_id = defaultdict(Counter)
    for (sf, _), r in refs.items():
        per_id[r.get("provider_group_id") or 0][sf] += 1
    want = {gid: (len(c), sum(c.values()), sum(1 for n in c.values() if n > 1))
            for gid, c in per_id.items() if len(c) >= 2}
    got = {r["provider_group_id"]: (r["documents"], r["elements"], r["repeated_within"])
           for r in jobs.reused_provider_ids(spark, base).collect()}
    assert got == want
    # Rate rows pointing at ids their document never defines.
    known = {(sf, r.get("provider_group_id") or 0) for (sf, _), r in refs.items()}
    rows, ids, total = Counter(), defaultdict(set), Counter()
    for row, n in model.flatten_rates(base).items():
        total[row[0]] += n
        if (row[0], row[1]) not in known:
            rows[row[0]] += n
            ids[row[0]].add(row[1])
    want = {sf: (rows[sf], len(ids[sf]), total[sf]) for sf in rows}
    got = {r["source_file"]: (r["rate_rows"], r["unknown_ids"], r["all_rate_rows"])
           for r in jobs.unknown_provider_references(spark, base).collect()}
    assert got == want


def test_tin_crosswalk(spark):
    from collections import defaultdict

    base = data_dir("odd")
    npis, docs, groups = defaultdict(set), defaultdict(set), defaultdict(set)
    for (sf, gid, npi, tt, tv), _ in model.provider_rows(base).items():
        npis[(tt, tv)].add(npi)
        docs[(tt, tv)].add(sf)
        groups[(tt, tv)].add((sf, gid))
    got = {(r["tin_type"], r["tin_value"]): (r["npi_count"], r["npis"], r["documents"], r["groups"])
           for r in jobs.tin_npi_crosswalk(spark, base).collect()}
    want = {k: (len(v), sorted(v), len(docs[k]), len(groups[k])) for k, v in npis.items()}
    assert got == want


def test_provider_stats(spark):
    base = data_dir("odd")
    resolved = model.resolved_references(base)
    rows = model.provider_rows(base)
    groups = sum(len(g or []) for _, _, g in resolved)
    got = jobs.provider_stats(spark, base).first()
    assert got["references"] == len(resolved)
    assert got["groups"] == groups
    assert got["npis"] == sum(rows.values())
    assert got["unique_npis"] == len({k[2] for k in rows})


def test_billing_code_catalog(spark):
    from collections import defaultdict

    base = data_dir("odd")
    items, _ = model.valid_items(base)
    per = defaultdict(lambda: {"items": 0, "files": set(), "names": Counter(), "rows": 0})
    for (sf, _), it in items.items():
        k = (model.text(it.get("billing_code_type")), model.text(it.get("billing_code")))
        e = per[k]
        e["items"] += 1
        e["files"].add(sf)
        e["names"][model.text(it.get("name"))] += 1
        for b in it.get("negotiated_rates") or []:
            if b:
                e["rows"] += len(b.get("provider_references") or []) * len(b.get("negotiated_prices") or [])
    want = {}
    for k, e in per.items():
        top = min(e["names"].items(), key=lambda kv: (-kv[1], kv[0]))[0]
        want[k] = (e["items"], len(e["files"]), len(e["names"]), top, e["rows"])
    got = {(r["billing_code_type"], r["billing_code"]): (r["items"], r["files"], r["names"], r["name"], r["rate_rows"])
           for r in jobs.billing_code_catalog(spark, base).collect()}
    assert got == want


def test_file_reports(spark):
    from collections import defaultdict

    base = data_dir("odd")
    _, bad_items = model.valid_items(base)
    _, bad_refs = model.valid_refs(base)
    staged = {}
    for name in ("ref_elements", "item_elements"):
        per = defaultdict(Counter)
        for r in model.rows(base, name):
            per[r["source_file"]][r["idx"]] += 1
        staged[name] = per
    landings = defaultdict(list)
    for m in model.rows(base, "mrf_files"):
        landings[m["source_file"]].append(m["landed_at"])
    files = set(landings) | set(staged["ref_elements"]) | set(staged["item_elements"])
    got = {r["source_file"]: r for r in jobs.file_landing_report(spark, base).collect()}
    assert set(got) == files
    for sf in files:
        r = got[sf]
        refs, items = staged["ref_elements"][sf], staged["item_elements"][sf]
        assert r["landings"] == len(landings[sf])
        assert r["reference_elements"] == len(refs) and r["item_elements"] == len(items)
        assert r["repeated_rows"] == sum(refs.values()) - len(refs) + sum(items.values()) - len(items)
        bad = sum(1 for k in bad_items | bad_refs if k[0] == sf)
        assert r["invalid_elements"] == bad
        assert r["in_manifest"] == bool(landings[sf])
    strict = {r["source_file"]: r for r in jobs.validate_documents_strict(spark, base).collect()}
    for sf, r in strict.items():
        bad_i = sorted(k[1] for k in bad_items if k[0] == sf)
        bad_r = sorted(k[1] for k in bad_refs if k[0] == sf)
        n_r, n_i = len(staged["ref_elements"][sf]), len(staged["item_elements"][sf])
        assert r["ok"] == (not bad_i and not bad_r and n_r > 0 and n_i > 0)
        assert r["first_invalid"] == (bad_i[0] if bad_i else (bad_r[0] if bad_r else None))


def test_fetch_health_by_host(spark):
    from collections import defaultdict
    from urllib.parse import urlsplit

    base = data_dir("sf0.01")
    refs, _ = model.valid_refs(base)
    locs = {r.get("location") for r in refs.values() if r.get("location")}
    attempts = defaultdict(list)
    for f in model.rows(base, "ref_fetches"):
        if f["location"] in locs:
            attempts[f["location"]].append(f)
    latest = model.latest_fetches(base)
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for loc in locs:
        w = want[(urlsplit(loc).hostname or "").lower()]
        rows = sorted(attempts[loc], key=lambda f: f["fetch_id"])
        w[0] += 1
        w[1] += len(rows)
        w[2] += len(rows) > 1
        w[3] += sum(1 for f in rows if f["http_status"] is None)
        w[4] += not model.body_groups(latest.get(loc))[0]
        seen = None
        for f in rows:
            if seen is not None and f["fetched_at"] < seen:
                w[5] += 1
            seen = f["fetched_at"] if seen is None else max(seen, f["fetched_at"])
    got = {r["host"]: [r["locations"], r["attempts"], r["retried"], r["timeouts"], r["failed"], r["late_rows"]]
           for r in jobs.fetch_health_by_host(spark, base).collect()}
    assert got == {k: v for k, v in want.items()}


def test_plan_rate_changes(spark):
    import datetime as dt
    from collections import defaultdict

    base = data_dir("sf0.01")

    def doc_date(text):
        for fmt in ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y"):
            try:
                if text and len(text) == 10:
                    return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                pass
        return None

    plan_files = defaultdict(lambda: defaultdict(set))
    for m in model.rows(base, "mrf_files"):
        key = m["plan_id"] if m["plan_id"] is not None else m["reporting_entity_name"].strip().lower()
        d = doc_date(m["last_updated_on"])
        if d is not None:
            plan_files[key][d].add(m["source_file"])
    side = {}
    for key, dates in plan_files.items():
        ordered = sorted(dates, reverse=True)
        if len(ordered) >= 2:
            for f in dates[ordered[0]]:
                side[f] = (key, "new")
            for f in dates[ordered[1]]:
                side[f] = (key, "old")
    by_ref = defaultdict(list)
    for sf, gid, npi, tt, tv in model.provider_rows(base):
        by_ref[(sf, gid)].append(npi)
    mins = defaultdict(dict)
    for row in model.flatten_rates(base):
        sf, pr, rate, code, ctype, _, ntype, bclass, _ = row
        if sf not in side:
            continue
        key, s = side[sf]
        for npi in set(by_ref.get((sf, pr), [])):
            k = (key, code, ctype, npi, ntype, bclass)
            mins[k][s] = min(rate, mins[k].get(s, rate))
    want = {k: (v["old"], v["new"]) for k, v in mins.items()
            if "old" in v and "new" in v and v["old"] != v["new"]}
    got = {(r["plan_key"], r["billing_code"], r["billing_code_type"], r["npi"], r["negotiated_type"],
            r["billing_class"]): (r["old_rate"], r["new_rate"])
           for r in jobs.plan_rate_changes(spark, base).collect()}
    assert got == want


def test_registry_and_coverage_reports(spark):
    from collections import defaultdict

    base = data_dir("odd")
    rows = model.provider_rows(base)
    registry = {r["npi"] for r in model.rows(base, "npi_registry")}
    plan_of = {}
    for m in model.rows(base, "mrf_files"):
        plan_of[m["source_file"]] = (m["plan_id"] if m["plan_id"] is not None
                                     else (m["reporting_entity_name"] or "").strip().lower() or None)
    # NPIs missing from the registry.
    miss_rows, miss_docs = Counter(), defaultdict(set)
    for (sf, gid, npi, tt, tv), n in rows.items():
        if npi not in registry:
            miss_rows[npi] += n
            miss_docs[npi].add(sf)
    got = {r["npi"]: (r["provider_rows"], r["documents"])
           for r in jobs.npis_missing_from_registry(spark, base).collect()}
    assert got == {k: (v, len(miss_docs[k])) for k, v in miss_rows.items()}
    # Match rate per document.
    per = defaultdict(lambda: [set(), set(), 0, 0])
    for (sf, gid, npi, tt, tv), n in rows.items():
        p = per[sf]
        p[0].add(npi)
        if npi in registry:
            p[1].add(npi)
            p[3] += n
        p[2] += n
    got = {r["source_file"]: (r["npis"], r["registered"], r["provider_rows"], r["registered_rows"])
           for r in jobs.registry_match_rate_by_file(spark, base).collect()}
    assert got == {k: (len(v[0]), len(v[1]), v[2], v[3]) for k, v in per.items()}
    # Network breadth per NPI.
    cov = defaultdict(lambda: [set(), set(), set(), 0])
    for (sf, gid, npi, tt, tv), n in rows.items():
        c = cov[npi]
        c[0].add(sf)
        if plan_of.get(sf) is not None:
            c[1].add(plan_of[sf])
        c[2].add((tt, tv))
        c[3] += n
    got = {r["npi"]: (r["documents"], r["plans"], r["tins"], r["provider_rows"])
           for r in jobs.npi_plan_coverage(spark, base).collect()}
    assert got == {k: (len(v[0]), len(v[1]), len(v[2]), v[3]) for k, v in cov.items()}


def test_rate_details_and_rates_in_force(spark):
    import datetime as dt
    from collections import defaultdict

    base = data_dir("odd")
    items, _ = model.valid_items(base)
    details = Counter()
    force = defaultdict(lambda: [0, 0, None])
    as_of = dt.date(2027, 1, 1)
    for (sf, _), it in items.items():
        for b in it.get("negotiated_rates") or []:
            if not b:
                continue
            ids = b.get("provider_references") or []
            for p in b.get("negotiated_prices") or []:
                p = p or {}
                exp = model.text(p.get("expiration_date"))
                sc = p.get("service_code")
                rate = float(p.get("negotiated_rate") or 0)
                try:
                    d = dt.datetime.strptime(exp, "%Y-%m-%d").date() if len(exp) == 10 else None
                except ValueError:
                    d = None
                in_force = d is None or d >= as_of
                key = (model.text(it.get("billing_code")), model.text(it.get("billing_code_type")))
                for _ in ids:
                    details[(sf, model.text(it.get("name")), model.text(it.get("description")),
                             model.text(it.get("billing_code_type_version")),
                             None if sc is None else tuple(sc), exp,
                             model.text(p.get("additional_information")))] += 1
                    f = force[key]
                    f[0 if in_force else 1] += 1
                    if in_force:
                        f[2] = rate if f[2] is None else min(f[2], rate)
    got = Counter(
        (r["source_file"], r["name"], r["description"], r["billing_code_type_version"],
         None if r["service_code"] is None else tuple(r["service_code"]), r["expiration_date"],
         r["additional_information"])
        for r in jobs.flatten_rate_details(spark, base).collect())
    assert got == details
    got = {(r["billing_code"], r["billing_code_type"]): (r["in_force"], r["expired"], r["min_rate_in_force"])
           for r in jobs.rates_in_force_on_date(spark, base).collect()}
    assert got == {k: tuple(v) for k, v in force.items()}


def test_clean_rate_text(spark):
    base = data_dir("odd")
    items, _ = model.valid_items(base)

    def clean(v):
        return "" if v in ("null", "<nil>") else v.strip()

    want = Counter()
    for (sf, _), it in items.items():
        for b in it.get("negotiated_rates") or []:
            if not b:
                continue
            for p in b.get("negotiated_prices") or []:
                p = p or {}
                mods = [clean(m) for m in (p.get("billing_code_modifier") or []) if m is not None]
                for i in b.get("provider_references") or []:
                    want[(sf, 0 if i is None else i, float(p.get("negotiated_rate") or 0),
                          clean(model.text(it.get("billing_code"))),
                          clean(model.text(it.get("billing_code_type"))),
                          clean(model.text(it.get("negotiation_arrangement"))),
                          clean(model.text(p.get("negotiated_type"))),
                          clean(model.text(p.get("billing_class"))),
                          "|".join(m for m in mods if m))] += 1
    assert bag(jobs.clean_rate_text(spark, base)) == want


def test_reference_classification_and_remote_resolution(spark):
    base = data_dir("sf0.01")
    refs, _ = model.valid_refs(base)
    latest = model.latest_fetches(base)
    split = {(r["source_file"], r["idx"]): (r["provider_group_id"], r["location"], r["remote"], r["groups"])
             for r in jobs.split_references(spark, base).collect()}
    want = {}
    for k, r in refs.items():
        loc = r.get("location") or ""
        want[k] = (r.get("provider_group_id") or 0, loc, loc != "",
                   0 if loc else len(r.get("provider_groups") or []))
    assert split == want
    failed = {(r["source_file"], r["idx"]) for r in jobs.fetch_failures(spark, base).collect()}
    assert failed == {k for k, r in refs.items()
                      if r.get("location") and not model.body_groups(latest.get(r["location"]))[0]}
    last = {}
    for (sf, idx), r in sorted(refs.items()):
        loc = r.get("location")
        ok, groups = model.body_groups(latest.get(loc)) if loc else (False, None)
        if ok:
            last[(sf, r.get("provider_group_id") or 0)] = (idx, loc, len(groups or []))
    got = {(r["source_file"], r["provider_group_id"]): (r["idx"], r["location"], r["groups"])
           for r in jobs.resolve_remote_references(spark, base).collect()}
    assert got == last


def test_rate_derived_reports(spark):
    from collections import defaultdict
    from decimal import ROUND_HALF_EVEN, Decimal

    base = data_dir("odd")
    rates = model.flatten_rates(base)
    per_file = defaultdict(lambda: [0, 0])
    per_code = Counter()
    per_rate = Counter()
    for row, n in rates.items():
        per_file[row[0]][0] += n
        per_file[row[0]][1] += 1
        per_code[row[3]] += n
        per_rate[row[2]] += n
    got = {r["source_file"]: (r["rate_rows"], r["distinct_rows"], r["repeated"])
           for r in jobs.repeated_rate_rows(spark, base).collect()}
    assert got == {k: (a, b, a - b) for k, (a, b) in per_file.items()}
    got = {r["billing_code"]: (r["file_name"], r["object_key"], r["rows"])
           for r in jobs.export_manifest(spark, base).collect()}
    assert got == {c: (f"in_network_{c}.csv", f"mrf-output/in_network_{c}.csv", n) for c, n in per_code.items()}
    got = {r["negotiated_rate"]: (r["rate_text"], r["rows"]) for r in jobs.rate_text_export(spark, base).collect()}
    six = Decimal("0.000001")
    assert got == {v: (str(Decimal(v).quantize(six, rounding=ROUND_HALF_EVEN)), n) for v, n in per_rate.items()}
    items, _ = model.valid_items(base)
    vol = defaultdict(lambda: [0, 0])
    for _, it in items.items():
        key = (model.text(it.get("billing_code")), model.text(it.get("billing_code_type")))
        vol[key][1] += 1
        for b in it.get("negotiated_rates") or []:
            if b:
                vol[key][0] += len(b.get("provider_references") or []) * len(b.get("negotiated_prices") or [])
    ranked = sorted(((k, v) for k, v in vol.items() if v[0] > 0), key=lambda kv: (-kv[1][0], kv[0][0], kv[0][1]))[:20]
    got = [(r["rank"], r["billing_code"], r["billing_code_type"], r["rate_rows"], r["items"])
           for r in jobs.top_codes_by_rate_rows(spark, base).orderBy("rank").collect()]
    assert got == [(i + 1, k[0], k[1], v[0], v[1]) for i, (k, v) in enumerate(ranked)]


def test_inline_groups_and_trimmed_npis(spark):
    base = data_dir("odd")
    items, _ = model.valid_items(base)
    want = Counter()
    for (sf, _), it in items.items():
        for b in it.get("negotiated_rates") or []:
            if not b:
                continue
            for p in b.get("negotiated_prices") or []:
                p = p or {}
                mods = p.get("billing_code_modifier")
                mod = "" if mods is None else "|".join("" if m is None else m for m in mods)
                for g in b.get("provider_groups") or []:
                    g = g or {}
                    tin = g.get("tin") or {}
                    for v in g.get("npi") or []:
                        t = model.npi_text(v)
                        if model.kept(t):
                            want[(sf, t, model.text(tin.get("type")), model.text(tin.get("value")),
                                  float(p.get("negotiated_rate") or 0), model.text(it.get("billing_code")),
                                  model.text(it.get("billing_code_type")),
                                  model.text(it.get("negotiation_arrangement")),
                                  model.text(p.get("negotiated_type")), model.text(p.get("billing_class")),
                                  mod)] += 1
    assert bag(jobs.flatten_inline_groups(spark, base)) == want
    trimmed = Counter()
    for sf, gid, groups in model.resolved_references(base):
        for g in groups or []:
            g = g or {}
            tin = g.get("tin") or {}
            for v in g.get("npi") or []:
                t = model.npi_text(v)
                if t is not None and t.strip():
                    trimmed[(sf, gid, t.strip(), model.text(tin.get("type")), model.text(tin.get("value")))] += 1
    assert bag(jobs.trim_npi_groups(spark, base)) == trimmed
