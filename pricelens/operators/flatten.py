"""Unnesting rate items and provider groups into flat rows.

A rate block lists provider ids and prices, and every price applies to every
id, so flattening is a product inside each block.  The explodes run inside
one stage with no shuffle; price-level conversions are computed before the
last explode so they happen once per price rather than once per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.json_values import json_double, json_text
from pricelens.functions.npi import is_kept_npi, npi_text
from pricelens.functions.text import join_modifiers

_ITEM_TEXT = ("billing_code", "billing_code_type", "negotiation_arrangement")
_DETAIL_ITEM_TEXT = ("name", "description", "billing_code_type_version")


def _text_or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _or_default(c: Column, default: object, keep_nulls: bool) -> Column:
    return c if keep_nulls else F.coalesce(c, F.lit(default))


def _price_columns(p: Column, keep_nulls: bool = False) -> list[Column]:
    modifiers = F.transform(p["billing_code_modifier"], json_text)
    given = F.when(modifiers.isNotNull(), join_modifiers(modifiers))
    return [
        _or_default(json_double(p["negotiated_rate"]), 0.0, keep_nulls).alias("negotiated_rate"),
        _or_default(json_text(p["negotiated_type"]), "", keep_nulls).alias("negotiated_type"),
        _or_default(json_text(p["billing_class"]), "", keep_nulls).alias("billing_class"),
        (given if keep_nulls else join_modifiers(modifiers)).alias("billing_code_modifier"),
    ]


def _prices(items: DataFrame, keep: list[str], positions: bool = False) -> DataFrame:
    """One row per item, block and price, with the block's id list alongside."""
    if not positions:
        return items.select(*keep, F.explode("negotiated_rates").alias("b")).select(
            *keep,
            F.col("b.provider_references").alias("ids"),
            F.explode("b.negotiated_prices").alias("p"),
        )
    blocks = items.select(*keep, F.posexplode("negotiated_rates").alias("block_pos", "b"))
    return blocks.select(
        *keep,
        "block_pos",
        F.col("b.provider_references").alias("ids"),
        F.posexplode("b.negotiated_prices").alias("price_pos", "p"),
    )


def _explode_ids(per_price: DataFrame, positions: bool = False, keep_nulls: bool = False) -> DataFrame:
    """One row per id of the block; a null id becomes 0 unless nulls are kept."""
    if positions:
        exploded = per_price.select("*", F.posexplode("ids").alias("id_pos", "_id"))
    else:
        exploded = per_price.select("*", F.explode("ids").alias("_id"))
    return exploded.select(
        "*", _or_default(F.col("_id"), 0, keep_nulls).cast("bigint").alias("provider_reference")
    )


def flatten_prices(
    items: DataFrame, positions: bool = False, modifier_list: bool = False, keep_nulls: bool = False
) -> DataFrame:
    """One row per item, block and price, which applies to each of the block's provider ``ids``.

    These are the rows of :func:`flatten_rates` before ids get rows of their own; what does
    not depend on single ids is computed from far fewer rows here.
    """
    key = ["idx"] if positions else []
    prices = _prices(items, ["source_file", *key, *_ITEM_TEXT], positions).where(F.size("ids") > 0)
    return prices.select(
        "source_file",
        *key,
        *(["block_pos", "price_pos"] if positions else []),
        *[_or_default(F.col(c), "", keep_nulls).alias(c) for c in _ITEM_TEXT],
        *_price_columns(F.col("p"), keep_nulls),
        *([F.transform(F.col("p.billing_code_modifier"), json_text).alias("modifier_list")] if modifier_list else []),
        "ids",
    )


def flatten_rates(
    items: DataFrame, positions: bool = False, modifier_list: bool = False, keep_nulls: bool = False
) -> DataFrame:
    """Flatten valid items to one row per item, block, price and provider id.

    Repeats are kept; a block lacking either list, or with an empty one, gives
    no rows, and embedded provider groups are ignored.  Missing text becomes
    '' and a missing rate or id 0; text is kept exactly.

    ``positions`` adds idx, block_pos, price_pos and id_pos, which identify a
    row uniquely; ``modifier_list`` adds the price's modifier list as given.
    With ``keep_nulls``, what a document does not give stays NULL.
    """
    per_price = flatten_prices(items, positions, modifier_list, keep_nulls)
    return _explode_ids(per_price, positions, keep_nulls).select(
        "source_file",
        *(["idx", "block_pos", "price_pos", "id_pos"] if positions else []),
        "provider_reference",
        "negotiated_rate",
        "billing_code",
        "billing_code_type",
        "negotiation_arrangement",
        "negotiated_type",
        "billing_class",
        "billing_code_modifier",
        *(["modifier_list"] if modifier_list else []),
    )


def flatten_rate_details(items: DataFrame) -> DataFrame:
    """Rates with the item and price details the core flatten drops.

    Same rows as :func:`flatten_rates`, plus name, description and
    billing_code_type_version from the item and service_code (list as given,
    NULL when missing), expiration_date and additional_information from the
    price; missing text becomes ''.
    """
    keep = ["source_file", *_ITEM_TEXT, *_DETAIL_ITEM_TEXT]
    prices = _prices(items, keep).where(F.size("ids") > 0)
    p = F.col("p")
    per_price = prices.select(
        "source_file",
        *[_text_or_empty(F.col(c)).alias(c) for c in (*_ITEM_TEXT, *_DETAIL_ITEM_TEXT)],
        *_price_columns(p),
        F.transform(p["service_code"], json_text).alias("service_code"),
        _text_or_empty(json_text(p["expiration_date"])).alias("expiration_date"),
        _text_or_empty(json_text(p["additional_information"])).alias("additional_information"),
        "ids",
    )
    return _explode_ids(per_price).select(
        "source_file",
        "provider_reference",
        "negotiated_rate",
        "billing_code",
        "billing_code_type",
        "negotiation_arrangement",
        "negotiated_type",
        "billing_class",
        "billing_code_modifier",
        "name",
        "description",
        "billing_code_type_version",
        "service_code",
        "expiration_date",
        "additional_information",
    )


def flatten_inline_groups(items: DataFrame) -> DataFrame:
    """Price the providers embedded in rate blocks: one row per item, block,
    price, embedded group and kept NPI (the default flatten ignores these)."""
    keep = ["source_file", *_ITEM_TEXT]
    blocks = items.select(*keep, F.explode("negotiated_rates").alias("b")).where(
        F.size("b.provider_groups") > 0
    )
    prices = blocks.select(
        *keep, F.col("b.provider_groups").alias("groups"), F.explode("b.negotiated_prices").alias("p")
    ).select(
        "source_file",
        *[_text_or_empty(F.col(c)).alias(c) for c in _ITEM_TEXT],
        *_price_columns(F.col("p")),
        "groups",
    )
    per_group = prices.select(
        "*", F.explode("groups").alias("g")
    ).drop("groups")
    per_npi = per_group.select(
        "*",
        _text_or_empty(json_text(F.col("g.tin.type"))).alias("tin_type"),
        _text_or_empty(json_text(F.col("g.tin.value"))).alias("tin_value"),
        F.explode("g.npi").alias("npi_value"),
    ).withColumn("npi", npi_text(F.col("npi_value")))
    return per_npi.where(is_kept_npi(F.col("npi"))).select(
        "source_file",
        "npi",
        "tin_type",
        "tin_value",
        "negotiated_rate",
        "billing_code",
        "billing_code_type",
        "negotiation_arrangement",
        "negotiated_type",
        "billing_class",
        "billing_code_modifier",
    )


def group_npis(references: DataFrame, keep: list[str]) -> DataFrame:
    """One row per reference, group and NPI value (before any NPI rule).

    ``references`` must hold ``provider_groups``; ``keep`` names the reference
    columns to carry.  Adds tin_type, tin_value ('' when missing), npi_value
    (the variant) and npi (its text).
    """
    groups = references.select(*keep, F.explode("provider_groups").alias("g"))
    return groups.select(
        *keep,
        _text_or_empty(json_text(F.col("g.tin.type"))).alias("tin_type"),
        _text_or_empty(json_text(F.col("g.tin.value"))).alias("tin_value"),
        F.explode("g.npi").alias("npi_value"),
    ).withColumn("npi", npi_text(F.col("npi_value")))


def flatten_provider_groups(references: DataFrame) -> DataFrame:
    """One row per reference, group and kept NPI, repeats kept.

    Columns: source_file, provider_group_id (NULL gives 0), npi, tin_type,
    tin_value.  NPIs that are JSON null, '', 'null' or '<nil>' are dropped.
    """
    rows = group_npis(references, ["source_file", "provider_group_id"])
    return rows.where(is_kept_npi(F.col("npi"))).select(
        "source_file",
        F.coalesce("provider_group_id", F.lit(0).cast("bigint")).alias("provider_group_id"),
        "npi",
        "tin_type",
        "tin_value",
    )
