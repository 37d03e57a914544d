"""Hand-worked cases for the scalar expressions."""

from __future__ import annotations

import csv
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from fieldbook.functions import (
    bucket_ranges,
    clean_name,
    clean_name_text,
    concat_label,
    dedupe_names,
    format_fixed,
    is_balanced,
    parse_fields,
    percent_label,
    regex_rewrite,
    round_half_even,
    sentinel_to_null,
    to_integer,
    to_number,
)
from fieldbook.plans.exemptions import EXEMPTION_RANGES


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_to_number(spark):
    cases = {
        "1,200": None, "5d": None, "n/a": None, "": None, " 800 ": 800.0, "+5": 5.0, ".5": 0.5,
        "1e3": 1000.0, "5.": 5.0, "-2.5E-1": -0.25, "Inf": None, "0x10": None, "1_000": None, None: None,
    }
    assert one_column(spark, list(cases), "string", to_number) == list(cases.values())


def test_to_integer(spark):
    cases = {"12": 12, " 7 ": 7, "-3": -3, "1.0": None, "NA": None, "99999999999999999999": None}
    assert one_column(spark, list(cases), "string", to_integer) == list(cases.values())


def test_sentinel_to_null(spark):
    got = one_column(spark, [-1.0, 0.0, 95.0, float("nan"), None, -0.5], "double", sentinel_to_null)
    assert got == [None, 0.0, 95.0, None, None, None]


def test_exemption_ranges(spark):
    values = [0.5, 1.0, 4.99, 5.0, 10.0, 25.0, 49.9, 50.0, 50.01, None]
    got = one_column(spark, values, "double", lambda c: bucket_ranges(c, EXEMPTION_RANGES))
    assert got == [
        "Less than 1", "2 to 5", "2 to 5", "6 to 10", "11 to 25", "26 to 50", "26 to 50",
        None, "More than 50", None,
    ]


def test_round_half_even(spark):
    got = one_column(spark, [2.5, 3.5, -2.5, 0.5, 1.4999, None], "double", lambda c: round_half_even(c, 0))
    assert got == [2.0, 4.0, -2.0, 0.0, 1.0, None]


def test_format_fixed(spark):
    got = one_column(spark, [94.0, 94.04, 94.06, 1234.5, None, 0.25], "double", lambda c: format_fixed(c, 1))
    assert got == ["94.0", "94.0", "94.1", "1234.5", None, "0.2"]


def test_labels(spark):
    got = one_column(spark, [93.5, 92.5, 94.49], "double", lambda c: concat_label("Mean U.S. Rate (", c, ")"))
    assert got == ["Mean U.S. Rate (94)", "Mean U.S. Rate (92)", "Mean U.S. Rate (94)"]
    assert one_column(spark, [12.25], "double", lambda c: percent_label(c, 1)) == ["12.2%"]


def test_regex_rewrite_keeps_unmatched(spark):
    got = one_column(
        spark, ["A -- B -- C", "A--B", "Solo", None], "string", lambda c: regex_rewrite(c, r"(.*)\s--.*")
    )
    assert got == ["A -- B", "A--B", "Solo", None]


NAME_CASES = {
    "e\u0301cole": "ecole",
    "Vi\u1ec7t": "viet",
    "Index": "index", " MMR ": "mmr", "xPer": "x_per", "%Rate": "percent_rate", "#id": "numberid", "a%b": "apercentb",
    "Año Escolar": "ano_escolar", "1st": "x1st", "__": "x", "camelCaseName": "camel_case_name",
    "ABC": "abc", "a1B": "a1_b", "Élan vital!": "elan_vital",
}


def test_clean_name_column(spark):
    assert one_column(spark, list(NAME_CASES), "string", clean_name) == list(NAME_CASES.values())


def test_clean_name_text_matches_column_rule():
    assert [clean_name_text(n) for n in NAME_CASES] == list(NAME_CASES.values())
    assert dedupe_names(["a", "b", "a", "a"]) == ["a", "b", "a_2", "a_3"]


def _made_up_fields(rng: random.Random) -> list[str]:
    # Invented field values exercising commas, quotes and blanks inside CSV fields.
    pool = ["Elm School", "Oak, Inc.", 'The "Best" Academy', "", "NA", " padded ", '""', "a,b,c", '"', "97,5"]
    return [rng.choice(pool) for _ in range(rng.randint(1, 8))]


def test_parse_fields_matches_python_csv(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        fields = _made_up_fields(rng)
        buf = io.StringIO()
        csv.writer(buf, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), lineterminator="").writerow(fields)
        rows.append(buf.getvalue())
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [(r.ok, r.fields) for r in df.select(is_balanced(F.col("line")).alias("ok"),
                                                parse_fields(F.col("line")).alias("fields")).collect()]
    for line, (ok, fields) in zip(rows, got):
        expected = next(csv.reader([line]))
        expected = [None if f.strip() in ("", "NA") else f.strip() for f in expected]
        assert ok, line
        assert fields == expected, line


def test_unbalanced_quote_detected(spark):
    # Deliberately truncated made-up lines.
    lines = ['1,"Oak, Inc', '1,"Oak, Inc.",x', 'a,b"c', '"x""y",z']
    df = spark.createDataFrame([(r,) for r in lines], "line string")
    assert [r[0] for r in df.select(is_balanced(F.col("line"))).collect()] == [False, True, False, True]


def test_quoted_escape_and_empty(spark):
    df = spark.createDataFrame([('"a""b","",""""," NA ",x',)], "line string")
    assert df.select(parse_fields(F.col("line"))).first()[0] == ['a"b', None, '"', None, "x"]


@pytest.mark.parametrize("value", [0.0, 1e-9, 123.456])
def test_format_fixed_zero_digits(spark, value):
    got = one_column(spark, [value], "double", lambda c: format_fixed(c, 2))[0]
    assert math.isclose(float(got), round(value, 2))
