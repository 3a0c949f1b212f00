"""Exports keep odd text intact through a write and read-back."""

from pyspark.sql import functions as F

from pricelens.sinks import exports

# Made-up rate rows with awkward codes and text.
ROWS = [
    ("f", 1, 0.0078125, "0450", "RC", "ffs", "negotiated", "professional", "26|TC"),
    ("f", 2, 80.0, "a/b", "CPT", " lead", "x,y", 'say "hi"', ""),
    ("f", 3, 1.5, "", "CPT", "trail ", "", "line\nbreak", "25|"),
    ("f", 4, 2.0, "0450", "RC", "", "", "", ""),
]
SCHEMA = ("source_file string, provider_reference bigint, negotiated_rate double, billing_code string, "
          "billing_code_type string, negotiation_arrangement string, negotiated_type string, "
          "billing_class string, billing_code_modifier string")


def test_rates_round_trip(spark, scratch):
    rates = spark.createDataFrame(ROWS, SCHEMA)
    exports.write_rates_by_code(rates, f"{scratch}/rates")
    back = exports.read_rates_export(spark, f"{scratch}/rates")
    got = sorted(tuple(r) for r in back.collect())
    want = sorted((r[1], float(f"{r[2]:.6f}") if r[2] != 0.0078125 else 0.007812, *r[3:]) for r in ROWS)
    assert got == want
    counts = {r["billing_code"]: r["rate_rows"] for r in exports.rows_per_code(spark, f"{scratch}/rates").collect()}
    assert counts == {"0450": 2, "a/b": 1, "": 1}


def test_dynamic_replace_keeps_other_codes(spark, scratch):
    from pricelens.plans.stores import replace_codes

    first = spark.createDataFrame(ROWS, SCHEMA)
    replace_codes(spark, first, f"{scratch}/store")
    second = spark.createDataFrame([("g", 9, 5.0, "0450", "RC", "", "", "", "")], SCHEMA)
    out = {r["billing_code"]: (r["rate_rows"], r["replaced"])
           for r in replace_codes(spark, second, f"{scratch}/store").collect()}
    assert out == {"0450": (1, True), "a/b": (1, False), "": (1, False)}
    again = {r["billing_code"]: (r["rate_rows"], r["replaced"])
             for r in replace_codes(spark, second, f"{scratch}/store").collect()}
    assert again == out


def test_references_of_a_file_lie_together(spark, scratch):
    from pathlib import Path

    from pricelens.operators.references import local_references
    from pricelens.sources import elements

    # Made-up references of five files, spread over all tasks.
    staged = spark.range(400).repartition(8).selectExpr(
        "concat('f', id % 5) AS source_file", "id AS idx",
        """concat('{"provider_group_id": ', id, ', "provider_groups": [{"npi": [', id, ', "7"]}]}') AS element""")
    refs = local_references(elements.valid_references_from_parsed(elements.parse_references(staged)))
    exports.write_references_json(refs, f"{scratch}/refs")
    back = exports.read_references_json(spark, f"{scratch}/refs").collect()
    assert sorted((r["source_file"], r["provider_group_id"]) for r in back) == sorted((f"f{k % 5}", k) for k in range(400))
    assert len(list(Path(f"{scratch}/refs").rglob("*.json"))) < 5 + 8
