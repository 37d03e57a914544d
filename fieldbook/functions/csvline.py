"""Split one CSV line into fields with built-in string expressions.

Commas inside double quotes do not split; a doubled quote inside quotes stands for one quote
character; the quotes themselves are removed.  A line is balanced when it holds an even number
of quote characters, which is exactly when no quoted section is left open.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed by an even number of quote characters up to the end of the line lies outside
# quotes.  Possessive quantifiers keep the look-ahead linear.
SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
# A doubled quote followed by an odd number of quote characters lies inside a quoted section, so
# it is an escaped quote; elsewhere '""' is an empty quoted section.
ESCAPED_QUOTE = r'""(?=[^"]*+"(?:[^"]*+"[^"]*+")*+[^"]*+$)'
# Private-use character standing in for an escaped quote while the other quotes are removed.
_PLACEHOLDER = "\ue000"


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def is_balanced(line: Column) -> Column:
    """True when every opened double quote is closed."""
    return quote_count(line) % 2 == 0


def split_fields(line: Column) -> Column:
    """Array of raw (still quoted) fields of a balanced line; trailing empty fields are kept.

    Lines without any quote character (the usual case) split on plain commas, skipping the
    look-ahead pattern.
    """
    quoted = F.split(line, SPLIT_OUTSIDE_QUOTES, -1)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def unquote(field: Column) -> Column:
    """Remove CSV quoting from one field: escaped quotes become one quote, others are dropped."""
    marked = F.regexp_replace(field, ESCAPED_QUOTE, _PLACEHOLDER)
    bare = F.replace(marked, F.lit('"'), F.lit(""))
    return F.when(F.instr(field, '"') == 0, field).otherwise(
        F.replace(bare, F.lit(_PLACEHOLDER), F.lit('"'))
    )


def parse_fields(line: Column, null_values: tuple[str, ...] = ("", "NA")) -> Column:
    """Array of unquoted, trimmed fields; empty and ``NA`` fields become null."""

    def clean(field: Column) -> Column:
        value = F.trim(unquote(field))
        return F.when(~value.isin(*null_values), value)

    return F.transform(split_fields(line), clean)
