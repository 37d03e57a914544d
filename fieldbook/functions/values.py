"""Scalar ``Column -> Column`` expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific number, optional sign.  Anything else ('1,200', '5d', 'n/a', hex,
# 'Inf', '1_000') is not a number.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Whole number, optional sign.
INTEGER_PATTERN = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c: Column | str) -> Column:
    """Negative numbers mean "not reported" and become null; zero stays; NaN becomes null.

    Spark orders NaN above every number, so ``NaN >= 0`` is true: the NaN test is explicit.
    """
    c = _col(c)
    return F.when((c >= 0) & ~F.isnan(c), c)


def to_number(c: Column | str) -> Column:
    """Text to double after trimming; text that is not a plain number becomes null.

    The pattern guard comes first because Spark's own cast accepts forms such as ``5d``.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_integer(c: Column | str) -> Column:
    """Text to bigint after trimming; anything but a whole number (or an overflow) is null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def recode_values(c: Column | str, mapping: Mapping[object, object]) -> Column:
    """Replace listed values by their labels; other values pass through unchanged."""
    c = _col(c)
    if not mapping:
        return c
    expr = None
    for old, new in mapping.items():
        cond = c == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return expr.otherwise(c)


def bucket_ranges(c: Column | str, rules: Sequence[tuple[str, float, str]]) -> Column:
    """Label a number by the first matching rule; no match (or null) gives null.

    Each rule is ``(op, bound, label)`` with ``op`` one of ``<``, ``<=``, ``>``, ``>=``, ``==``.
    """
    c = _col(c)
    ops = {
        "<": lambda b: c < b,
        "<=": lambda b: c <= b,
        ">": lambda b: c > b,
        ">=": lambda b: c >= b,
        "==": lambda b: c == b,
    }
    expr = None
    for op, bound, label in rules:
        cond = ops[op](F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def classify_text(
    c: Column | str, patterns: Sequence[tuple[str, str]], regex: bool = False
) -> Column:
    """Label text by the first pattern it contains (case-sensitive); no match gives null.

    With ``regex=False`` each pattern is a literal substring, otherwise a Java regular expression.
    """
    c = _col(c)
    expr = None
    for pattern, label in patterns:
        cond = c.rlike(pattern) if regex else F.instr(c, pattern) > 0
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def regex_rewrite(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Replace each match of ``pattern`` by its captured ``group``; unmatched text is unchanged.

    Unlike ``regexp_extract``, text without a match keeps its value instead of becoming ''.
    """
    return F.regexp_replace(_col(c), pattern, f"${group}")


def scale_percent(percent: Column | str, total: Column | str) -> Column:
    """Head count from a percent of a total, ``(percent * total) / 100``; null propagates."""
    return (_col(percent) * _col(total)) / F.lit(100)


def as_indicator(cond: Column) -> Column:
    """A boolean as 0/1 for arithmetic; null stays null."""
    return cond.cast("int")


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, halves to the even neighbour (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(c), digits)


def format_fixed(c: Column | str, digits: int = 1) -> Column:
    """Number to text with exactly ``digits`` decimals, halves to even, no digit grouping.

    Casting through a decimal avoids both ``format_number``'s commas and ``format_string``'s
    rendering of null; null stays null.
    """
    rounded = F.bround(_col(c), digits)
    return rounded.cast(f"decimal(38,{digits})").cast("string")


def concat_label(prefix: str, c: Column | str, suffix: str = "") -> Column:
    """``prefix`` + number rounded half-even to an integer, without decimals + ``suffix``."""
    whole = F.bround(_col(c), 0).cast("long").cast("string")
    return F.concat(F.lit(prefix), whole, F.lit(suffix))


def percent_label(c: Column | str, digits: int = 0) -> Column:
    """A value already on the 0-100 scale written with ``digits`` decimals and a ``%`` sign."""
    return F.concat(format_fixed(c, digits) if digits else
                    F.bround(_col(c), 0).cast("long").cast("string"), F.lit("%"))
