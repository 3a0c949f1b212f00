"""Record schemas of rate-file elements and of the flat tables.

Parse schemas keep loosely typed leaves as variants so decoding can check the
JSON type of each value (see :mod:`pricelens.functions.json_values`).  Ids
are parsed as bigint, which rejects text, fractions and exponent forms.
"""

from __future__ import annotations

CORRUPT = "_corrupt_record"

# Keys of the rate-file record types.  Keys match in any letter case, so
# elements are rewritten to these lower-case spellings before parsing.
KNOWN_KEYS = (
    "provider_references",
    "provider_group_id",
    "provider_groups",
    "location",
    "npi",
    "tin",
    "type",
    "value",
    "in_network",
    "negotiation_arrangement",
    "name",
    "billing_code_type_version",
    "billing_code_type",
    "billing_code_modifier",
    "billing_code",
    "description",
    "negotiated_rates",
    "negotiated_prices",
    "negotiated_rate",
    "negotiated_type",
    "billing_class",
    "service_code",
    "expiration_date",
    "additional_information",
)

GROUP_PARSE = "struct<npi: array<variant>, tin: struct<type: variant, value: variant>>"

PRICE_PARSE = (
    "struct<negotiated_rate: variant, negotiated_type: variant, billing_class: variant, "
    "billing_code_modifier: array<variant>, service_code: array<variant>, "
    "expiration_date: variant, additional_information: variant>"
)

BLOCK_PARSE = (
    f"struct<provider_references: array<bigint>, negotiated_prices: array<{PRICE_PARSE}>, "
    f"provider_groups: array<{GROUP_PARSE}>>"
)

ITEM_FIELDS = (
    "negotiation_arrangement: variant, name: variant, billing_code_type: variant, "
    "billing_code_type_version: variant, billing_code: variant, description: variant, "
    f"negotiated_rates: array<{BLOCK_PARSE}>"
)

REFERENCE_FIELDS = (
    f"provider_group_id: bigint, location: variant, provider_groups: array<{GROUP_PARSE}>"
)

ITEM_PARSE = f"struct<{ITEM_FIELDS}, {CORRUPT}: string>"

REFERENCE_PARSE = f"struct<{REFERENCE_FIELDS}, {CORRUPT}: string>"

# A whole document, read at once (small documents only).
DOCUMENT_PARSE = (
    f"provider_references array<struct<{REFERENCE_FIELDS}>>, "
    f"in_network array<struct<{ITEM_FIELDS}>>"
)

# A fetched body: only its provider groups are used.
BODY_PARSE = f"struct<provider_groups: array<{GROUP_PARSE}>, {CORRUPT}: string>"

# Flat tables.
RATE_COLUMNS = (
    "source_file",
    "provider_reference",
    "negotiated_rate",
    "billing_code",
    "billing_code_type",
    "negotiation_arrangement",
    "negotiated_type",
    "billing_class",
    "billing_code_modifier",
)

PROVIDER_COLUMNS = ("source_file", "provider_group_id", "npi", "tin_type", "tin_value")

# Registry columns used for matching, and the short names they get.
REGISTRY_COLUMNS = (
    ("npi", "npi"),
    ("provider_organization_name", "org_name"),
    ("provider_last_name", "last_name"),
    ("provider_first_name", "first_name"),
    ("practice_city", "city"),
    ("practice_state", "state"),
    ("practice_postal_code", "zip"),
    ("practice_phone", "phone"),
    ("taxonomy_code_1", "taxonomy_code"),
)

# CSV headers of a registry extract for each registry column.
REGISTRY_HEADERS = {
    "npi": "NPI",
    "provider_organization_name": "Provider Organization Name (Legal Business Name)",
    "provider_last_name": "Provider Last Name (Legal Name)",
    "provider_first_name": "Provider First Name",
    "practice_city": "Provider Business Practice Location Address City Name",
    "practice_state": "Provider Business Practice Location Address State Name",
    "practice_postal_code": "Provider Business Practice Location Address Postal Code",
    "practice_phone": "Provider Business Practice Location Address Telephone Number",
    "taxonomy_code_1": "Healthcare Provider Taxonomy Code_1",
}
