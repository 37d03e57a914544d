"""Schools found by linking records, compared with a search over all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from folders import data_folder
from fieldbook.plans.schools import registry
from fieldbook.plans.schools.registry import REACH, registry_of, school_registry
from fieldbook.sources import SCHOOL_REPORTS_SCHEMA, read_table

COLUMNS = ["state", "name", "mmr", "lng", "lat"]


def records(spark, rows):
    made = [dict(zip(COLUMNS, row)) for row in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in SCHOOL_REPORTS_SCHEMA.names) for r in made], SCHOOL_REPORTS_SCHEMA)


def by_all_pairs(rows):
    """Groups of row numbers; names are compared as given."""
    def place(i):
        x, y = rows[i][3:]
        return (x, y) if x is not None and y is not None and x == x and y == y else None

    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            a, b = place(i), place(j)
            close = a is b is None or (a and b and abs(a[0] - b[0]) <= REACH and abs(a[1] - b[1]) <= REACH)
            if rows[i][:2] == rows[j][:2] and close:
                parent[root(i)] = root(j)
    groups = defaultdict(list)
    for i in range(len(rows)):
        groups[root(i)].append(i)
    return sorted(groups.values())


def found_groups(spark, rows):
    # The row's number travels in the rate, which linking ignores.
    numbered = [(state, name, float(i), x, y) for i, (state, name, _, x, y) in enumerate(rows)]
    schools, kept = registry_of(records(spark, numbered))
    groups = defaultdict(list)
    for r in kept.collect():
        groups[r.school_id].append(int(r.mmr))
    assert {r.school_id: r.n_rows for r in schools.collect()} == {k: len(v) for k, v in groups.items()}
    return sorted(sorted(g) for g in groups.values())


def test_scattered_and_crowded_points_match_all_pairs(spark):
    rng = random.Random(5)
    rows = [("Utah", "oak", None, rng.uniform(0, 0.5), rng.uniform(0, 0.5)) for _ in range(150)]
    # One crowded cell, and points that only meet across a corner.
    rows += [("Utah", "elm", None, rng.uniform(0, 0.014), rng.uniform(0, 0.014)) for _ in range(80)]
    rows += [("Utah", "elm", None, 0.1 + 0.022 * i, 0.1 - 0.022 * i) for i in range(12)]
    rows += [("Utah", "elm", None, 0.5 + rng.choice([0.0, 0.01, 0.04]), 0.5 + rng.choice([0, 0.035])) for _ in range(10)]
    rows += [("Ohio", "oak", None, x, y) for x in (None, 1.0, float("nan")) for y in (None, 2.0)]
    assert found_groups(spark, rows) == by_all_pairs(rows)


def test_a_chain_is_one_school_with_its_first_location(spark):
    rows = [("Utah", "  Oak\t Hill ", 90.0, -110.0 + 0.02 * i, 40.0) for i in range(30)]
    rows += [("Utah", "OAK HILL", -1.0, -110.0, 40.0), ("Utah", "oak hill", 80.0, None, 40.0)]
    found = {r.n_locations: r for r in registry_of(records(spark, rows))[0].collect()}
    assert len(found) == 2
    chain, unplaced = found[30], found[0]
    assert (chain.school_name, chain.lng, chain.lat, chain.n_rows, chain.mean_mmr) == ("oak hill", -110.0, 40.0, 31, 90.0)
    assert (unplaced.lng, unplaced.lat, unplaced.n_rows, unplaced.mean_mmr) == (None, None, 1, 80.0)


def test_schools_apart_are_not_linked_on_a_grid(spark, monkeypatch):
    def unexpected(edges):
        raise AssertionError("gaps alone part these schools")

    monkeypatch.setattr(registry, "component_roots", unexpected)
    rows = [("Utah", "oak", None, 0.5 * (i // 9) + 0.01 * (i % 3), 0.5 * (i % 9 // 3)) for i in range(90)]
    assert found_groups(spark, rows) == by_all_pairs(rows)


def test_every_record_is_registered_whatever_the_order(spark, scratch):
    folder = data_folder("odd")
    raw = read_table(spark, folder, "school_reports")
    registry = school_registry(spark, folder, f"{scratch}/rows").collect()
    assert sum(r.n_rows for r in registry) == raw.count() == spark.read.parquet(f"{scratch}/rows").count()
    again = registry_of(raw.orderBy(F.rand(3)))[0].collect()
    assert {r.school_id for r in again} == {r.school_id for r in registry}
    assert len({(r.state, r.school_name, r.lng, r.lat) for r in registry}) == len(registry)


def test_no_records(spark):
    registry, rows = registry_of(records(spark, []))
    assert registry.collect() == rows.collect() == []
