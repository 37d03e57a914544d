"""snake_case name cleaning, as a Column expression over header text and for DataFrame columns.

Rule, in order: spell ``%`` as ``percent`` and ``#`` as ``number``; remove accents; put ``_``
between a lower-case letter or digit and a following upper-case letter; lower-case; replace every
run of characters other than ``a-z`` and ``0-9`` with ``_``; trim ``_`` from both ends; prefix
``x`` when the result starts with a digit; an empty result becomes ``x``.  Repeated names get
``_2``, ``_3``, ... in order of appearance.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, derived from Unicode decomposition.

    Covers Latin-1 Supplement through Latin Extended-B (U+00C0-U+024F) and Latin Extended Additional
    (U+1E00-U+1EFF): a letter is mapped when its
    canonical decomposition is an ASCII letter followed by combining marks only.
    """
    accented, plain = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        base, marks = decomposed[0], decomposed[1:]
        if len(decomposed) > 1 and base.isascii() and base.isalpha() and all(
            unicodedata.combining(m) for m in marks
        ):
            accented.append(ch)
            plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED, UNACCENTED = _accent_table()
COMBINING = "[\u0300-\u036f]"


def strip_accents(c: Column) -> Column:
    """Replace accented Latin letters by their base letter and drop accents written on their own."""
    return F.regexp_replace(F.translate(c, ACCENTED, UNACCENTED), COMBINING, "")


def clean_name(c: Column | str) -> Column:
    """snake_case form of one name (without the repeat suffix)."""
    c = F.col(c) if isinstance(c, str) else c
    c = F.replace(c, F.lit("%"), F.lit("percent"))
    c = F.replace(c, F.lit("#"), F.lit("number"))
    c = strip_accents(c)
    c = F.regexp_replace(c, r"([a-z0-9])([A-Z])", "$1_$2")
    c = F.lower(c)
    c = F.regexp_replace(c, r"[^a-z0-9]+", "_")
    c = F.regexp_replace(c, r"^_+|_+$", "")
    c = F.when(c.rlike(r"^[0-9]"), F.concat(F.lit("x"), c)).otherwise(c)
    return F.when(c == "", F.lit("x")).otherwise(c)


def clean_name_text(name: str) -> str:
    """The same rule on a Python string (used for DataFrame column names, which are metadata)."""
    s = name.replace("%", "percent").replace("#", "number")
    s = "".join(
        unicodedata.normalize("NFD", ch)[0]
        if ch in ACCENTED
        else ch
        for ch in s
    )
    s = re.sub(COMBINING, "", s)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = s.lower()
    s = re.sub(r"[^a-z0-9]+", "_", s)
    s = s.strip("_")
    if s[:1].isdigit():
        s = "x" + s
    return s or "x"


def dedupe_names(names: list[str]) -> list[str]:
    """Second and later uses of a name get ``_2``, ``_3``, ... in order."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        seen[name] = seen.get(name, 0) + 1
        out.append(name if seen[name] == 1 else f"{name}_{seen[name]}")
    return out


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to unique snake_case."""
    return df.toDF(*dedupe_names([clean_name_text(c) for c in df.columns]))
