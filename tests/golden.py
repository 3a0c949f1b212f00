"""A small rate document, split into element rows, with known answers.

Every value here is made up for the tests: names, NPIs, TINs, hosts and
codes are invented.
"""

import datetime as dt
import json

REFERENCES = [
    {"provider_group_id": 1, "provider_groups": [
        {"npi": [1000000001, "1000000002"], "tin": {"type": "ein", "value": "01-0000001"}},
        {"npi": [1000000001, 1000000001], "tin": {"type": "npi", "value": "1000000001"}}]},
    {"provider_group_id": 2, "provider_groups": [
        {"npi": [1000000003, None, "", "null", "<nil>", 0], "tin": {"type": "ein", "value": "02-0000002"}},
        {"npi": [], "tin": {"type": "ein", "value": "02-0000009"}}]},
    {"provider_group_id": 3, "location": "https://example.invalid/g3.json"},
    {"provider_group_id": 4, "location": "https://example.invalid/g4.json"},
]

ITEMS = [
    {"negotiation_arrangement": "ffs", "name": "Office visit", "billing_code_type": "CPT",
     "billing_code_type_version": "2024", "billing_code": "99213", "description": "Established patient",
     "negotiated_rates": [
         {"provider_references": [1, 2], "negotiated_prices": [
             {"negotiated_rate": 100.5, "negotiated_type": "negotiated", "billing_class": "professional",
              "billing_code_modifier": ["26", "TC"], "service_code": ["11", "22"],
              "expiration_date": "9999-12-31"},
             {"negotiated_rate": 80, "negotiated_type": "percentage", "billing_class": "institutional"}]},
         {"provider_groups": [{"npi": [1000000004], "tin": {"type": "ein", "value": "04-0000004"}}],
          "negotiated_prices": [{"negotiated_rate": 55, "negotiated_type": "negotiated",
                                 "billing_class": "professional"}]}]},
    {"negotiation_arrangement": "bundle", "billing_code_type": "RC", "billing_code": "0450",
     "negotiated_rates": [
         {"provider_references": [3, 4, 99], "negotiated_prices": [
             {"negotiated_rate": 1200.25, "negotiated_type": "fee schedule",
              "billing_class": "institutional"}]}]},
    {"billing_code_type": "CPT", "billing_code": "99213", "negotiated_rates": [
        {"provider_references": [2], "negotiated_prices": [
            {"negotiated_type": "fee schedule", "billing_code_modifier": ["25", None]}]}]},
    {"negotiation_arrangement": "ffs", "billing_code_type": "CPT", "billing_code": "0001U",
     "negotiated_rates": []},
]

G3_BODY = {"provider_group_id": 777, "provider_groups": [
    {"npi": [1000000005], "tin": {"type": "ein", "value": "03,0000003"}}]}

SOURCE = "s3://landing.example/basic.json.gz"

REGISTRY_COLUMNS = [
    "npi", "entity_type_code", "provider_organization_name", "provider_last_name",
    "provider_first_name", "practice_city", "practice_state", "practice_postal_code",
    "practice_phone", "taxonomy_code_1", "enumeration_date", "last_update_date",
]

REGISTRY = [
    ("1000000001", "1", None, "DOE", "ANN", "TOWN", "CA", "90001", "5550001", "207Q00000X", "01/01/2010", "01/01/2020"),
    ("1000000001", "1", None, "DOE", "ANN", "TOWN", "CA", "90001", "5550001", "207Q00000X", "01/01/2010", "01/01/2020"),
    ("1000000003", "2", "CLINIC", None, None, "CITY", "ny", "10001", "5550003", "261Q00000X", "01/01/2011", "02/01/2021"),
    ("1000000003", "2", "CLINIC", None, None, "CITY", "ny", "10001", "5550004", "261Q00000X", "01/01/2011", "03/01/2021"),
    ("1000000002", "1", None, "ROE", "BO", "VILLE", "TX", "73301", "5550002", "208D00000X", "01/01/2012", "01/01/2022"),
    ("1000000005", "1", None, "POE", "CY", "BURG", "WA", "98001", "5550005", "207R00000X", "01/01/2013", "01/01/2023"),
    ("1000000009", "1", None, "LOE", "DI", "HAM", "OR", "97001", "5550009", "207X00000X", "01/01/2014", "01/01/2024"),
]


def write_tables(spark, folder: str) -> str:
    """Write the golden document's tables as parquet under ``folder``."""
    t0 = dt.datetime(2026, 10, 1, 12, 0, 0)
    refs = [(SOURCE, i, json.dumps(r)) for i, r in enumerate(REFERENCES)]
    items = [(SOURCE, i, json.dumps(r)) for i, r in enumerate(ITEMS)]
    fetches = [
        (1, "https://example.invalid/g3.json", 1, t0, 200, json.dumps(G3_BODY), None),
        (2, "https://example.invalid/g4.json", 1, t0, 404, "<html>404</html>",
         "not found"),
    ]
    manifest = [(1, SOURCE, "Example Plan", "health insurance issuer", "Example PPO", "HIOS",
                 "0000000001", "group", "2026-10-01", "1.0.0", 1000, t0)]
    spark.createDataFrame(refs, "source_file string, idx bigint, element string").write.parquet(
        f"{folder}/ref_elements.parquet")
    spark.createDataFrame(items, "source_file string, idx bigint, element string").write.parquet(
        f"{folder}/item_elements.parquet")
    spark.createDataFrame(
        fetches,
        "fetch_id bigint, location string, attempt int, fetched_at timestamp, http_status int, "
        "body string, error string").write.parquet(f"{folder}/ref_fetches.parquet")
    spark.createDataFrame(REGISTRY, ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)).write.parquet(
        f"{folder}/npi_registry.parquet")
    spark.createDataFrame(
        manifest,
        "landing_id bigint, source_file string, reporting_entity_name string, "
        "reporting_entity_type string, plan_name string, plan_id_type string, plan_id string, "
        "plan_market_type string, last_updated_on string, version string, file_bytes bigint, "
        "landed_at timestamp").write.parquet(f"{folder}/mrf_files.parquet")
    return folder
