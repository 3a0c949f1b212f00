"""String functions for rate rows and export names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" in rate files; the optional cleaning empties them.
PLACEHOLDER_TEXTS = ("null", "<nil>")

# Leading or trailing white space, Unicode spaces and tabs included.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def join_modifiers(modifiers: Column) -> Column:
    """Join a modifier list with '|', in order; a NULL element leaves an empty
    slot and a missing list gives ''."""
    return F.coalesce(F.array_join(modifiers, "|", ""), F.lit(""))


def clean_text(c: Column) -> Column:
    """Optional cleaning of one text value.

    Exactly 'null' or '<nil>' becomes ''; anything else is trimmed of leading
    and trailing white space.  The placeholder test comes first, so ' null '
    becomes 'null'.  NULL stays NULL.
    """
    return F.when(c.isin(*PLACEHOLDER_TEXTS), F.lit("")).otherwise(
        F.regexp_replace(c, _OUTER_SPACE, "")
    )


def clean_text_list(arr: Column) -> Column:
    """Clean each element, then drop NULL and empty results; NULL list gives []."""
    cleaned = F.transform(F.coalesce(arr, F.array().cast("array<string>")), clean_text)
    return F.filter(cleaned, lambda x: x.isNotNull() & (x != ""))


def format_rate(rate: Column) -> Column:
    """A rate as text with six decimals, as the CSV exports carry it.

    The exact binary value is rounded half to even, with no exponent, so
    0.0078125 gives '0.007812', 0.0099995 gives '0.009999' and 80 gives '80.000000'.

    Taking the whole part away is exact, and the rest in millionths is off by far less than a
    millionth of one, so only next to a half can it round wrongly.  From 2 ** 32 on the rest has
    at most 20 bits, and its product is exact.
    """
    size = F.abs(rate)
    product = (size - F.floor(size)) * 1_000_000.0
    safe = (size >= 2.0 ** 32) | (F.abs(product - F.floor(product) - 0.5) > 1e-6)
    millionths = F.rint(product).cast("bigint")
    text = F.concat(F.when(rate < 0, F.lit("-")).otherwise(F.lit("")),
                    (F.floor(size) + F.when(millionths == 1_000_000, 1).otherwise(0)).cast("string"), F.lit("."),
                    F.lpad((millionths % 1_000_000).cast("string"), 6, "0"))
    # From 2 ** 53 on a rate has no fraction.
    return F.when((size < 2.0 ** 53) & safe, text).otherwise(
        F.call_function("format_number", rate, F.lit("0.000000")))


def output_key(prefix: Column | str, billing_code: Column) -> Column:
    """Object key of a per-code rate export: ``prefix/in_network_<code>.csv``."""
    prefix_col = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(prefix_col, F.lit("/"), export_file_name(billing_code))


def export_file_name(billing_code: Column) -> Column:
    """File name of a per-code rate export: ``in_network_<code>.csv``."""
    return F.concat(F.lit("in_network_"), billing_code, F.lit(".csv"))
