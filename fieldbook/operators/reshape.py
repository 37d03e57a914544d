"""Wide-to-long reshaping and list explosion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.values import recode_values


def unpivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    names_to: str = "name",
    values_to: str = "value",
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per input row and measure; null values are kept.

    ``labels`` renames the measure names (``{"xper": "personal"}``).  This is a narrow ``Expand``
    in the plan: no shuffle.
    """
    out = df.unpivot(list(ids), list(values), names_to, values_to)
    if labels:
        out = out.withColumn(names_to, recode_values(names_to, labels))
    return out


def explode_tags(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row per list element; a null or empty list gives no row, repeats stay."""
    alias = alias or column
    others = [F.col(c) for c in df.columns if c != column]
    pos = df.columns.index(column)
    exploded = F.explode(F.col(column)).alias(alias)
    return df.select(*others[:pos], exploded, *others[pos:])
