"""Confidence intervals, features that occur together, unbeaten trails and rates as of each month."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import same_rows
from folders import data_folder
from fieldbook.plans.reports import latest_lines
from fieldbook.plans.reports.monthly import monthly_rates
from fieldbook.plans.schools import clean_rate_rows
from fieldbook.plans.schools.comparisons import mean_intervals
from fieldbook.plans.trails.choices import frequent_feature_sets, unbeaten_trails
from fieldbook.sources import read_table
from fieldbook.sources.reports import accepted_records, classify_lines


def test_intervals_match_plain_resampling(spark):
    rng = np.random.default_rng(8)
    states = {
        "even": rng.uniform(60, 100, 400), "skewed": np.maximum(100 - rng.exponential(4, 150), 0),
        "rounded": np.where(rng.random(300) < 0.1, 0.0, 95.0), "narrow": rng.uniform(95.01, 95.09, 200),
        "equal": np.full(120, 93.3), "one": np.array([88.0]), None: np.array([10.0, 90.0]),
    }
    rows = [(state, float(v)) for state, values in states.items() for v in values]
    got = {r.state: r for r in mean_intervals(spark.createDataFrame([*rows, ("none", None)], "state string, mmr double")).collect()}
    assert got.keys() == states.keys()
    for state, values in states.items():
        r, n = got[state], len(values)
        assert r.n_values == n and r.mean_mmr == pytest.approx(values.mean())
        assert values.min() <= r.low <= r.high <= values.max()
        if n >= 100:
            means = rng.choice(values, (20000, n)).mean(axis=1)
            allowed = 0.2 * values.std(ddof=1) / math.sqrt(n) + 1e-9
            assert [r.low, r.high] == pytest.approx(np.quantile(means, [0.025, 0.975]), abs=allowed)
    random.Random(1).shuffle(rows)
    again = mean_intervals(spark.createDataFrame(rows, "state string, mmr double").repartition(5)).collect()
    assert {r.state: (r.low, r.high) for r in again} == {k: (r.low, r.high) for k, r in got.items()}


def test_feature_sets_match_counts_of_all_sets(spark):
    rng = random.Random(2)
    tags = ["Lakes", "Lakes ", "Rivers", "Wildlife", "Ärger", "Zoo"]
    lists = [[t for t in tags if rng.random() < 0.4] for _ in range(130)]
    lists += [None, [], [None, "Zoo", "Zoo"], [None], ["Rare", "Lakes"], *[["Seven", "Times"]] * 7]
    rng.shuffle(lists)  # 142 lists
    kept = [set(x or []) - {None} for x in lists]
    got = frequent_feature_sets(spark.createDataFrame([(x,) for x in lists], "features array<string>"), 7 / 142).collect()
    expected, names = {}, sorted(set().union(*kept))
    for size in range(2, len(names) + 1):
        for together in combinations(names, size):
            n = sum(x.issuperset(together) for x in kept)
            if n >= 7:
                chance = math.prod(sum(t in x for x in kept) / 142 for t in together)
                expected[together] = (n, pytest.approx(n / 1.42), pytest.approx(n / 142 / chance))
    assert ("Seven", "Times") in expected and len(got) == len(expected)
    assert {tuple(r.features): (r.n_trails, r.percent, r.lift) for r in got} == expected


def test_unbeaten_trails_match_all_pairs(spark):
    rng = random.Random(9)
    rows = [
        (rng.choice(["north", "south", None]), f"trail {i}", rng.choice([None, *range(1, 12)]), rng.randrange(12), rng.randrange(6))
        for i in range(400)
    ]
    rows = [(region, name, *(None if v is None else float(v) for v in x)) for region, name, *x in rows]
    rows += rows[:40]
    whole = [r for r in rows if r[2] is not None]

    def beats(o, r):
        return o[0] == r[0] and o[2] <= r[2] and o[3] <= r[3] and o[4] >= r[4] and o[2:] != r[2:]

    expected = [r for r in whole if not any(beats(o, r) for o in whole)]
    schema = "location_general string, name string, length_total double, gain double, rating double"
    got = [tuple(r) for r in unbeaten_trails(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_months_match_a_refresh_at_each_months_end(spark):
    lines = read_table(spark, data_folder("odd"), "report_lines").cache()
    months = sorted({(r.received_at.year, r.received_at.month) for r in lines.select("received_at").distinct().collect()})
    got = monthly_rates(lines).cache()
    assert got.select("month").distinct().count() == len(months)
    for year, month in (months[0], months[len(months) // 2], months[-1]):
        end = dt.datetime(year + month // 12, month % 12 + 1, 1)
        current = latest_lines(lines.filter(F.col("received_at") < F.lit(end.isoformat()).cast("timestamp")))
        rates = clean_rate_rows(accepted_records(classify_lines(current))).groupBy("state").agg(
            F.count("*").alias("n_schools"), F.avg("mmr").alias("mean_mmr"), F.avg("overall").alias("mean_overall")
        )
        assert same_rows(got.filter(F.col("month") == dt.date(year, month, 1)).drop("month"), rates)
