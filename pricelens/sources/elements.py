"""Decoding staged elements of rate documents.

Rate documents arrive split into their array elements, one row per element
of ``provider_references`` (reference elements) or ``in_network`` (item
elements), each kept as JSON text with its ``source_file`` and position
``idx``.  Decoding:

* counts an element once when it was staged more than once (rows sharing
  ``(source_file, idx)`` are copies);
* matches keys in any letter case and ignores unknown keys;
* checks every used field's JSON type: ids must be integral numbers without
  fraction or exponent, rates numbers, text fields strings (a billing code
  may be a number), lists arrays and objects objects; null is always allowed;
* sets aside invalid elements, with a reason, instead of failing the run.

Everything runs JVM-side: ``from_json`` with a fixed schema, variant leaves
for the type checks, and higher-order functions over the nested lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.functions.json_values import (
    all_true,
    is_json_number,
    is_json_number_or_text,
    is_json_object,
    is_json_text,
    json_double,
    json_text,
)

ITEMS = "in_network"
REFERENCES = "provider_references"

# A key holding an upper-case letter; only such elements need rewriting.
_KEY_WITH_UPPER = r'"[A-Za-z0-9_]*[A-Z][A-Za-z0-9_]*"\s*:'
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT}


def normalize_keys(text: Column) -> Column:
    """Rewrite known keys in any letter case to their lower-case spelling.

    A JSON string followed by ':' is always a key, so the rewrite cannot touch
    values; rows without an upper-case key are passed through untouched.
    """
    rewritten = text
    for key in schemas.KNOWN_KEYS:
        rewritten = F.regexp_replace(rewritten, rf'(?i)"{key}"(\s*):', f'"{key}"$1:')
    return F.when(text.rlike(_KEY_WITH_UPPER), rewritten).otherwise(text)


def distinct_elements(elements: DataFrame) -> DataFrame:
    """One row per ``(source_file, idx)``; staged copies count once.

    The shuffle on ``(source_file, idx)`` spreads even one huge document
    evenly.  Its partition count is ``spark.sql.shuffle.partitions`` rather
    than an adaptive one: decoding after it is CPU-heavy per byte, and
    adaptive coalescing sized by compressed bytes would pack the JSON text
    into too few tasks.  Size that setting for the element table.
    """
    n = int(elements.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return elements.repartition(n, "source_file", "idx").dropDuplicates(["source_file", "idx"])


def _group_ok(g: Column) -> Column:
    tin = g["tin"]
    return g.isNull() | tin.isNull() | (is_json_text(tin["type"]) & is_json_text(tin["value"]))


def groups_ok(groups: Column) -> Column:
    """Every provider group's TIN type and value are strings (or null)."""
    return all_true(groups, _group_ok)


def _price_ok(p: Column) -> Column:
    return p.isNull() | (
        is_json_number(p["negotiated_rate"])
        & is_json_text(p["negotiated_type"])
        & is_json_text(p["billing_class"])
        & all_true(p["billing_code_modifier"], is_json_text)
        & all_true(p["service_code"], is_json_text)
        & is_json_text(p["expiration_date"])
        & is_json_text(p["additional_information"])
    )


def _block_ok(b: Column) -> Column:
    return b.isNull() | (
        all_true(b["negotiated_prices"], _price_ok) & groups_ok(b["provider_groups"])
    )


def _reason(text: Column, parsed_ok: Column, types_ok: Column) -> Column:
    return (
        F.when(parsed_ok & types_ok, F.lit(None).cast("string"))
        .when(~text.rlike(r"^[ \t\n\r]*\{"), F.lit("not a JSON object"))
        .when(~is_json_object(text), F.lit("malformed or truncated JSON, or not a single object"))
        .when(~parsed_ok, F.lit("a used field has the wrong JSON type (id, rate, list or object)"))
        .otherwise(F.lit("a text field is not a JSON string"))
    )


def _parse_once(elements: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add the parsed struct as a column that later filters and projections
    read instead of re-parsing.

    Exploding a one-element array is a barrier the optimizer does not inline
    through; without it, the parse would be copied into every predicate and
    projection that reads the struct, and run several times per element.
    """
    return elements.select("*", F.explode(F.array(parsed)).alias(name))


def item_types_ok(item: Column) -> Column:
    """Every used field of a parsed item has its JSON type (see module doc)."""
    return F.coalesce(
        is_json_text(item["negotiation_arrangement"])
        & is_json_text(item["name"])
        & is_json_text(item["billing_code_type"])
        & is_json_text(item["billing_code_type_version"])
        & is_json_number_or_text(item["billing_code"])
        & is_json_text(item["description"])
        & all_true(item["negotiated_rates"], _block_ok),
        F.lit(False),
    )


def parse_items(elements: DataFrame) -> DataFrame:
    """Parse item elements; adds ``item`` (parsed struct), ``valid`` and ``reason``."""
    parsed = _parse_once(
        elements,
        "item",
        F.from_json(normalize_keys(F.col("element")), schemas.ITEM_PARSE, _JSON_OPTIONS),
    )
    item = F.col("item")
    parsed_ok = item.isNotNull() & item[schemas.CORRUPT].isNull() & is_json_object(F.col("element"))
    types_ok = item_types_ok(item)
    # A parsed number forgets how it was written (450.0, 4.5e2), so it is read from the text.
    # Nested objects can have codes too; the item's own has the parsed value.
    written = F.regexp_extract_all(normalize_keys(F.col("element")), F.lit(r'"billing_code"\s*:\s*([-+.0-9eE]+)'), 1)
    own = F.filter(written, lambda n: n.try_cast("double") == json_double(item["billing_code"]))
    code = F.when(~is_json_text(item["billing_code"]), F.element_at(own, -1))
    return parsed.withColumn("valid", parsed_ok & types_ok).withColumn(
        "reason", _reason(F.col("element"), parsed_ok, types_ok)
    ).withColumn("numeric_code", code)


def parse_references(elements: DataFrame) -> DataFrame:
    """Parse reference elements; adds ``ref`` (parsed struct), ``valid`` and ``reason``."""
    parsed = _parse_once(
        elements,
        "ref",
        F.from_json(normalize_keys(F.col("element")), schemas.REFERENCE_PARSE, _JSON_OPTIONS),
    )
    ref = F.col("ref")
    parsed_ok = ref.isNotNull() & ref[schemas.CORRUPT].isNull() & is_json_object(F.col("element"))
    types_ok = F.coalesce(
        is_json_text(ref["location"]) & groups_ok(ref["provider_groups"]), F.lit(False)
    )
    return parsed.withColumn("valid", parsed_ok & types_ok).withColumn(
        "reason", _reason(F.col("element"), parsed_ok, types_ok)
    )


def parse_body(body: Column) -> Column:
    """Parse a fetched body as a provider reference (only its groups are used)."""
    return F.from_json(normalize_keys(body), schemas.BODY_PARSE, _JSON_OPTIONS)


def body_resolves(parsed: Column, body: Column) -> Column:
    """A body resolves when it is a JSON object whose provider groups decode."""
    return (
        body.isNotNull()
        & is_json_object(body)
        & parsed.isNotNull()
        & parsed[schemas.CORRUPT].isNull()
        & groups_ok(parsed["provider_groups"])
    )


def valid_items(item_elements: DataFrame) -> DataFrame:
    """Valid, distinct item elements with their parsed fields as top-level columns.

    Columns: source_file, idx, negotiation_arrangement, name, billing_code_type,
    billing_code_type_version, billing_code, description (text or NULL) and
    negotiated_rates (parsed blocks with variant leaves).
    """
    return valid_items_from_parsed(parse_items(distinct_elements(item_elements)))


def valid_items_from_parsed(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The valid rows of :func:`parse_items` output, as in :func:`valid_items`."""
    it = F.col("item")
    return parsed.where("valid").select(
        "source_file",
        "idx",
        *(extra or []),
        json_text(it["negotiation_arrangement"]).alias("negotiation_arrangement"),
        json_text(it["name"]).alias("name"),
        json_text(it["billing_code_type"]).alias("billing_code_type"),
        json_text(it["billing_code_type_version"]).alias("billing_code_type_version"),
        F.coalesce("numeric_code", json_text(it["billing_code"])).alias("billing_code"),
        json_text(it["description"]).alias("description"),
        it["negotiated_rates"].alias("negotiated_rates"),
    )


def valid_references(ref_elements: DataFrame) -> DataFrame:
    """Valid, distinct reference elements.

    Columns: source_file, idx, provider_group_id (NULL when missing), location
    (text or NULL) and provider_groups (parsed groups with variant NPIs).
    """
    return valid_references_from_parsed(parse_references(distinct_elements(ref_elements)))


def valid_references_from_parsed(parsed: DataFrame) -> DataFrame:
    """The valid rows of :func:`parse_references` output, as in :func:`valid_references`."""
    r = F.col("ref")
    return parsed.where("valid").select(
        "source_file",
        "idx",
        r["provider_group_id"].alias("provider_group_id"),
        json_text(r["location"]).alias("location"),
        r["provider_groups"].alias("provider_groups"),
    )


def invalid_elements(ref_elements: DataFrame, item_elements: DataFrame) -> DataFrame:
    """Distinct elements of either section that cannot be decoded, with a reason.

    Columns: section, source_file, idx, element, reason.
    """
    refs = (
        parse_references(distinct_elements(ref_elements))
        .where(~F.col("valid"))
        .select(F.lit(REFERENCES).alias("section"), "source_file", "idx", "element", "reason")
    )
    items = (
        parse_items(distinct_elements(item_elements))
        .where(~F.col("valid"))
        .select(F.lit(ITEMS).alias("section"), "source_file", "idx", "element", "reason")
    )
    return refs.unionByName(items)


# An "npi" list, holding scalars or strings (which may contain brackets).
# Possessive quantifiers never go back, which on a list of thousands would exhaust the stack.
_NPI_LIST = r'"npi"\s*:\s*\[((?:[^\[\]"]++|"(?:[^"\\]++|\\.)*+")*+)\]'
# One JSON scalar inside such a list, exactly as written.
_SCALAR = r'"(?:[^"\\]++|\\.)*+"|[^,\s]++'


def raw_npi_values(texts: DataFrame, text_col: str) -> DataFrame:
    """Every NPI value in the ``npi`` lists of JSON texts, as written.

    Returns one row per occurrence: raw (the value's JSON text, outer white
    space removed) and npi_text (its text by the NPI rule).  Texts must
    already have lower-case keys (see :func:`normalize_keys`).
    """
    from pricelens.functions.npi import npi_text

    lists = texts.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(_NPI_LIST), 1)).alias("l"))
    raw = lists.select(F.explode(F.regexp_extract_all("l", F.lit(_SCALAR), 0)).alias("raw"))
    return raw.select("raw", npi_text(F.try_parse_json("raw")).alias("npi_text"))
