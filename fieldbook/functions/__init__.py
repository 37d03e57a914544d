"""``Column -> Column`` expressions."""

from fieldbook.functions.csvline import is_balanced, parse_fields, split_fields, unquote
from fieldbook.functions.names import clean_name, clean_name_text, clean_names, dedupe_names
from fieldbook.functions.values import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    as_indicator,
    bucket_ranges,
    classify_text,
    concat_label,
    format_fixed,
    percent_label,
    recode_values,
    regex_rewrite,
    round_half_even,
    scale_percent,
    sentinel_to_null,
    to_integer,
    to_number,
)

__all__ = [
    "INTEGER_PATTERN",
    "NUMBER_PATTERN",
    "as_indicator",
    "bucket_ranges",
    "classify_text",
    "clean_name",
    "clean_name_text",
    "clean_names",
    "concat_label",
    "dedupe_names",
    "format_fixed",
    "is_balanced",
    "parse_fields",
    "percent_label",
    "recode_values",
    "regex_rewrite",
    "round_half_even",
    "scale_percent",
    "sentinel_to_null",
    "split_fields",
    "to_integer",
    "to_number",
    "unquote",
]
