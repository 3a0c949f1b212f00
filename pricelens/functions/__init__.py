"""Column functions: JSON value types, NPI text, string cleaning, dates."""

from pricelens.functions.json_values import (
    is_json_number,
    is_json_number_or_text,
    is_json_text,
    json_text,
)
from pricelens.functions.npi import is_kept_npi, npi_text
from pricelens.functions.text import (
    clean_text,
    clean_text_list,
    format_rate,
    join_modifiers,
    output_key,
)

__all__ = [
    "is_json_number",
    "is_json_number_or_text",
    "is_json_text",
    "json_text",
    "is_kept_npi",
    "npi_text",
    "clean_text",
    "clean_text_list",
    "format_rate",
    "join_modifiers",
    "output_key",
]
