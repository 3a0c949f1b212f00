"""Optional filters and cleaning rules.  None of them changes a default job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import clean_text, clean_text_list

# Price types the negotiated-type filter keeps, exactly as written.
KEPT_NEGOTIATED_TYPES = ("negotiated", "fee schedule")
# Arrangements of fee-for-service items, exactly as written ('' is missing).
FFS_ARRANGEMENTS = ("", "ffs")


def filter_ffs(rates: DataFrame) -> DataFrame:
    """Keep rates of fee-for-service items: arrangement '' (or missing) or
    exactly 'ffs'; case and spaces matter."""
    return rates.where(F.col("negotiation_arrangement").isin(*FFS_ARRANGEMENTS))


def filter_ffs_items(items: DataFrame) -> DataFrame:
    """The same rule on decoded items, applied before flattening so the
    predicate runs once per item instead of once per rate row."""
    return items.where(F.coalesce("negotiation_arrangement", F.lit("")).isin(*FFS_ARRANGEMENTS))


def filter_negotiated_type(rates: DataFrame) -> DataFrame:
    """Keep rates whose price type is exactly 'negotiated' or 'fee schedule'."""
    return rates.where(F.col("negotiated_type").isin(*KEPT_NEGOTIATED_TYPES))


_RATE_TEXT = (
    "billing_code",
    "billing_code_type",
    "negotiation_arrangement",
    "negotiated_type",
    "billing_class",
)


def clean_rate_text(rates_with_modifier_list: DataFrame) -> DataFrame:
    """Clean the text of flattened rates.

    Expects flattened rates whose ``billing_code_modifier`` is still the
    price's list (``modifier_list``).  Placeholders become '', other values are
    trimmed (Unicode spaces too), and the modifier list is cleaned element by
    element, empty results dropped, then joined with '|'.
    """
    df = rates_with_modifier_list
    return df.select(
        "source_file",
        "provider_reference",
        "negotiated_rate",
        *[clean_text(F.col(c)).alias(c) for c in _RATE_TEXT],
        F.array_join(clean_text_list(F.col("modifier_list")), "|").alias("billing_code_modifier"),
    )


def clean_service_codes(details: DataFrame) -> DataFrame:
    """Clean each price's service-code list: missing becomes [], placeholders
    and blanks are dropped, the rest trimmed, order and repeats kept."""
    return details.withColumn("service_code", clean_text_list(F.col("service_code")))


def trim_npi(npi_rows: DataFrame) -> DataFrame:
    """Optional NPI rule: trim each NPI text and drop blanks and JSON null;
    the texts 'null' and '<nil>' are kept."""
    trimmed = npi_rows.withColumn("npi", F.regexp_replace("npi", r"(?U)^\s+|\s+$", ""))
    return trimmed.where(F.col("npi").isNotNull() & (F.col("npi") != ""))
