"""A plain-Python statement of the decoding and flattening rules.

It reads the landed tables with pyarrow and applies the rules one element at
a time, so the Spark jobs can be checked against it on small tables.
"""

from __future__ import annotations

import json
import math
from collections import Counter

import pyarrow.parquet as pq

PLACEHOLDERS = {"", "null", "<nil>"}


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct(elements):
    seen = {}
    for r in elements:
        seen.setdefault((r["source_file"], r["idx"]), r["element"])
    return seen


def lower(obj):
    if isinstance(obj, dict):
        out = {}
        for k, v in obj.items():
            out[k.lower()] = lower(v)
        return out
    if isinstance(obj, list):
        return [lower(v) for v in obj]
    return obj


def load(text):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return lower(v) if isinstance(v, dict) else None


def is_text(v):
    return v is None or isinstance(v, str)


def is_int(v):
    return v is None or (type(v) is int and -(2 ** 63) <= v < 2 ** 63)


def is_num(v):
    return v is None or (type(v) in (int, float) and not isinstance(v, bool))


def is_list(v, each=lambda x: True):
    return v is None or (isinstance(v, list) and all(each(x) for x in v))


def group_ok(g):
    if g is None:
        return True
    if not isinstance(g, dict):
        return False
    tin = g.get("tin")
    tin_ok = tin is None or (isinstance(tin, dict) and is_text(tin.get("type")) and is_text(tin.get("value")))
    return is_list(g.get("npi")) and tin_ok


def ref_ok(r):
    return (r is not None and is_int(r.get("provider_group_id")) and is_text(r.get("location"))
            and is_list(r.get("provider_groups"), group_ok))


def price_ok(p):
    if p is None:
        return True
    if not isinstance(p, dict):
        return False
    return (is_num(p.get("negotiated_rate")) and is_text(p.get("negotiated_type"))
            and is_text(p.get("billing_class")) and is_list(p.get("billing_code_modifier"), is_text)
            and is_list(p.get("service_code"), is_text) and is_text(p.get("expiration_date"))
            and is_text(p.get("additional_information")))


def block_ok(b):
    if b is None:
        return True
    if not isinstance(b, dict):
        return False
    return (is_list(b.get("provider_references"), is_int)
            and is_list(b.get("negotiated_prices"), price_ok)
            and is_list(b.get("provider_groups"), group_ok))


def item_ok(it):
    if it is None:
        return False
    code = it.get("billing_code")
    return (all(is_text(it.get(k)) for k in (
        "negotiation_arrangement", "name", "billing_code_type", "billing_code_type_version",
        "description")) and (is_text(code) or is_num(code))
        and is_list(it.get("negotiated_rates"), block_ok))


def npi_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return str(int(round(v))) if math.isfinite(v) else None
    return json.dumps(v)


def kept(npi):
    return npi is not None and npi not in PLACEHOLDERS


def text(v):
    if v is None:
        return ""
    return v if isinstance(v, str) else json.dumps(v)


def valid_items(folder):
    out, bad = {}, set()
    for key, element in distinct(rows(folder, "item_elements")).items():
        it = load(element)
        if item_ok(it):
            out[key] = it
        else:
            bad.add(key)
    return out, bad


def valid_refs(folder):
    out, bad = {}, set()
    for key, element in distinct(rows(folder, "ref_elements")).items():
        r = load(element)
        if ref_ok(r):
            out[key] = r
        else:
            bad.add(key)
    return out, bad


def flatten_rates(folder):
    items, _ = valid_items(folder)
    out = Counter()
    for (sf, _), it in items.items():
        for b in it.get("negotiated_rates") or []:
            if b is None:
                continue
            ids = b.get("provider_references") or []
            for p in b.get("negotiated_prices") or []:
                p = p or {}
                mods = p.get("billing_code_modifier")
                mod = "" if mods is None else "|".join("" if m is None else m for m in mods)
                rate = p.get("negotiated_rate")
                for i in ids:
                    out[(sf, 0 if i is None else i, 0.0 if rate is None else float(rate),
                         text(it.get("billing_code")), text(it.get("billing_code_type")),
                         text(it.get("negotiation_arrangement")), text(p.get("negotiated_type")),
                         text(p.get("billing_class")), mod)] += 1
    return out


def latest_fetches(folder):
    best = {}
    for f in rows(folder, "ref_fetches"):
        k = f["location"]
        if k not in best or (f["fetched_at"], f["fetch_id"]) > (best[k]["fetched_at"], best[k]["fetch_id"]):
            best[k] = f
    return best


def body_groups(f):
    """(resolves, groups) for a latest fetch row."""
    if f is None or f["http_status"] != 200 or f["body"] is None:
        return False, None
    b = load(f["body"])
    if b is None or not is_list(b.get("provider_groups"), group_ok):
        return False, None
    return True, b.get("provider_groups")


def resolved_references(folder):
    refs, _ = valid_refs(folder)
    fetches = latest_fetches(folder)
    out, remote_last = [], {}
    for (sf, idx), r in sorted(refs.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        gid = r.get("provider_group_id") or 0
        loc = r.get("location")
        if loc:
            ok, groups = body_groups(fetches.get(loc))
            if ok:
                remote_last[(sf, gid)] = (idx, groups)
        else:
            out.append((sf, gid, r.get("provider_groups")))
    for (sf, gid), (_, groups) in remote_last.items():
        out.append((sf, gid, groups))
    return out


def provider_rows(folder):
    out = Counter()
    for sf, gid, groups in resolved_references(folder):
        for g in groups or []:
            g = g or {}
            tin = g.get("tin") or {}
            for v in g.get("npi") or []:
                t = npi_text(v)
                if kept(t):
                    out[(sf, gid, t, text(tin.get("type")), text(tin.get("value")))] += 1
    return out
