"""Provider identifiers (NPIs) as text.

NPIs arrive as JSON strings or numbers, sometimes in float or exponent form.
They become text by one rule: a string is kept as it is, a number becomes its
integer value rounded half to even in plain decimal (so ``1.000000001e9`` and
``1000000001.0`` both give ``1000000001``), booleans become ``true`` or
``false`` and JSON null stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.json_values import json_type

# Texts that stand for "no NPI" in rate files and are dropped from provider rows.
PLACEHOLDER_NPIS = ("", "null", "<nil>")


def npi_text(v: Column) -> Column:
    """Convert one NPI value held as a variant to its text form."""
    t = json_type(v)
    as_integer = (
        F.bround(F.variant_get(v, "$", "double"), 0)
        .try_cast("decimal(38,0)")
        .cast("string")
    )
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "STRING", F.variant_get(v, "$", "string"))
        .when(t == "BIGINT", F.variant_get(v, "$", "bigint").cast("string"))
        .when((t == "DOUBLE") | t.startswith("DECIMAL"), as_integer)
        .when(t == "BOOLEAN", F.variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def is_kept_npi(npi: Column) -> Column:
    """Default NPI rule: drop NULL and the placeholder texts; keep ``0``; trim nothing."""
    return npi.isNotNull() & ~npi.isin(*PLACEHOLDER_NPIS)
