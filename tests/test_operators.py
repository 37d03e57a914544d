"""Operators checked against hand-worked cases and brute-force versions on small built inputs."""

from __future__ import annotations

import math
import random
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from folders import data_folder
from fieldbook.operators.aggregates import count_by_predicate, mean_strict, threshold_share
from fieldbook.operators.categories import order_levels, order_levels_by, relabel_levels
from fieldbook.operators.columns import select_range
from fieldbook.operators.distributions import approx_kernel_density, histogram, kernel_density
from fieldbook.operators.joins import first_match_join, natural_left_join
from fieldbook.operators.ordering import top_k_with_ties
from fieldbook.operators.reshape import explode_tags, unpivot_measures
from fieldbook.operators.spatial import locate_points, ring_edges
from fieldbook.operators.windows import share_of_total, stack_offsets
from fieldbook.plans import schools


def values_df(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


# ---------------------------------------------------------------- histogram


def test_histogram_counts_and_edges(spark):
    vals = [0.0, 0.5, 1.0, 1.0, 2.0, None, float("nan")]
    rows = histogram(values_df(spark, vals), "v", 3).orderBy("bin").collect()
    # w = 1, origin = -0.5: bins (-0.5, 0.5], (0.5, 1.5], (1.5, 2.5]; closed on the right.
    assert [(r.bin, r.bin_start, r.bin_end, r.n) for r in rows] == [
        (0, -0.5, 0.5, 2), (1, 0.5, 1.5, 2), (2, 1.5, 2.5, 1)
    ]


def test_histogram_constant_and_empty(spark):
    rows = histogram(values_df(spark, [7.0, 7.0]), "v", 100).collect()
    assert len(rows) == 1 and rows[0].n == 2 and math.isclose(rows[0].bin_end - rows[0].bin_start, 0.1)
    assert histogram(values_df(spark, [None]), "v", 10).count() == 0


def test_histogram_sums_to_values(spark):
    rng = random.Random(3)
    vals = [rng.uniform(-5, 120) for _ in range(2000)]
    rows = histogram(values_df(spark, vals), "v", 150).collect()
    assert sum(r.n for r in rows) == len(vals)
    assert sorted(r.bin for r in rows) == list(range(len(rows)))


def test_histogram_null_group_is_its_own_group(spark):
    df = spark.createDataFrame(
        [("a", 0.0), ("a", 2.0), (None, 0.0), (None, 2.0), (None, 2.0), (None, None)], "g string, v double"
    )
    rows = histogram(df, "v", 3, by=["g"]).collect()
    counts = {(r.g, r.bin): r.n for r in rows}
    assert counts == {("a", 0): 1, ("a", 1): 0, ("a", 2): 1, (None, 0): 1, (None, 1): 0, (None, 2): 2}


# ---------------------------------------------------------------- density


def brute_density(values, grid_points=512):
    x = np.asarray(values, dtype=float)
    n = len(x)
    sd = x.std(ddof=1)
    q1, q3 = np.quantile(x, [0.25, 0.75])
    lo = min(sd, (q3 - q1) / 1.34)
    for fallback in (sd, abs(x.min()), 1.0):
        if lo == 0:
            lo = fallback
    h = 0.9 * lo * n ** -0.2
    grid = x.min() + np.arange(grid_points) * ((x.max() - x.min()) / (grid_points - 1))
    dens = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return grid, dens


def test_kernel_density_matches_brute_force(spark):
    rng = random.Random(11)
    vals = [round(rng.gauss(92, 4), 1) for _ in range(400)] + [100.0] * 30
    got = kernel_density(values_df(spark, vals), "v").orderBy("grid_index").collect()
    grid, dens = brute_density(vals)
    assert len(got) == 512
    assert np.allclose([r.x for r in got], grid, rtol=0, atol=1e-9)
    assert np.allclose([r.density for r in got], dens, rtol=1e-9, atol=1e-15)
    assert math.isclose(max(r.scaled for r in got), 1.0)


def test_kernel_density_small_groups(spark):
    assert kernel_density(values_df(spark, [5.0]), "v").count() == 0
    rows = kernel_density(values_df(spark, [5.0, 5.0]), "v").collect()
    assert len(rows) == 512 and all(r.x == 5.0 for r in rows)


def test_kernel_density_null_group_matches_brute_force(spark):
    rng = random.Random(5)
    vals = [round(rng.gauss(90, 3), 1) for _ in range(200)]
    df = spark.createDataFrame([(None, v) for v in vals] + [("b", 1.0), ("b", 2.0)], "g string, v double")
    got = kernel_density(df, "v", by=["g"]).filter(F.col("g").isNull()).orderBy("grid_index").collect()
    grid, dens = brute_density(vals)
    assert len(got) == 512
    assert np.allclose([r.density for r in got], dens, rtol=1e-9, atol=1e-15)


def test_approx_density_within_bound(spark):
    clean = schools.clean_rate_rows(schools.schools(spark, data_folder("sf0.01")))
    long = unpivot_measures(clean.select("mmr", "overall"), [], ["mmr", "overall"], "measure", "value")
    long = long.filter(F.col("value") > 75)
    exact = {(r.measure, r.grid_index): r for r in kernel_density(long, "value", ["measure"]).collect()}
    approx = {(r.measure, r.grid_index): r for r in approx_kernel_density(long, "value", ["measure"]).collect()}
    assert exact.keys() == approx.keys()
    peak = {m: max(r.density for (mm, _), r in exact.items() if mm == m) for m in ("mmr", "overall")}
    for key, e in exact.items():
        a = approx[key]
        assert a.x == e.x
        assert abs(a.density - e.density) <= 0.01 * peak[key[0]]
        assert abs(a.scaled - e.scaled) <= 0.01


# ---------------------------------------------------------------- approximate summaries


def test_approx_quantiles_within_rank_bound(spark):
    folder = data_folder("sf0.01")
    clean = schools.clean_rate_rows(schools.schools(spark, folder))
    values = {}
    for r in clean.filter(F.col("enroll").isNotNull()).select("state", "enroll").collect():
        values.setdefault(r.state, []).append(r.enroll)
    for row in schools.approx_enroll_quantiles(spark, folder).collect():
        vals = sorted(values.get(row.state, []))
        assert row.n_values == len(vals)
        for p, got in zip([0.25, 0.5, 0.75, 0.95], [row.p25, row.p50, row.p75, row.p95]):
            if not vals:
                assert got is None
                continue
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(vals)


def test_approx_distinct_within_five_percent(spark):
    folder = data_folder("odd")
    exact = {
        r.state: r.n
        for r in schools.schools(spark, folder).groupBy("state").agg(F.countDistinct("name").alias("n")).collect()
    }
    for row in schools.approx_distinct_schools(spark, folder).collect():
        assert abs(row.n_names - exact[row.state]) <= 0.05 * exact[row.state]


# ---------------------------------------------------------------- aggregates, windows, ordering


def test_mean_strict_and_predicate_counts(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("b", 4.0)], "k string, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(mean_strict("v").alias("m")).collect()}
    assert got == {"a": None, "b": 3.0}
    counts = {r.matches: r.n for r in count_by_predicate(df, F.col("v") > 1).collect()}
    assert counts == {False: 1, None: 1, True: 2}


def test_threshold_share_counts_sum(spark):
    df = spark.createDataFrame([("s", v) for v in [94.0, 95.0, 96.0, None, 100.0]], "state string, mmr double")
    r = threshold_share(df, ["state"], "mmr", 95.0).first()
    assert (r.n_total, r.n_below, r.n_at, r.n_above, r.n_missing) == (5, 1, 1, 2, 1)
    assert r.n_below + r.n_at + r.n_above + r.n_missing == r.n_total
    assert math.isclose(r.share_below, 0.25) and math.isclose(r.share_above, 0.5)


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 3.0)], "s string, m double")
    got = sorted((r.s, r.rank) for r in top_k_with_ties(df, "m", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]


def test_stack_offsets_and_shares(spark):
    df = spark.createDataFrame([("x", "personal", 5), ("x", "medical", 2), ("y", "medical", 4)],
                               "state string, kind string, n long")
    got = sorted((r.state, r.kind, r.bar_start, r.bar_end)
                 for r in stack_offsets(df, "n", ["state"], [F.col("kind").desc()]).collect())
    assert got == [("x", "medical", 5, 7), ("x", "personal", 0, 5), ("y", "medical", 0, 4)]
    shares = {(r.state, r.kind): r.share for r in share_of_total(df, "n", ["state"]).collect()}
    assert math.isclose(shares[("x", "personal")] + shares[("x", "medical")], 100.0)


def test_order_levels(spark):
    df = spark.createDataFrame([("zeta",), ("b",), ("alpha",), ("a",)], "lvl string")
    got = {r.lvl: r.lvl_order for r in order_levels(df, "lvl", ["b", "a"]).collect()}
    assert got == {"b": 1, "a": 2, "alpha": 3, "zeta": 4}
    renamed = {r.lvl for r in relabel_levels(df, "lvl", {"B": "b"}).collect()}
    assert renamed == {"zeta", "B", "alpha", "a"}


def test_order_levels_by_median(spark):
    df = spark.createDataFrame([("x", 3.0), ("x", 9.0), ("y", 1.0), ("z", None)], "t string, v double")
    got = {r.t: r.t_order for r in order_levels_by(df, "t", "v").collect()}
    assert got == {"y": 1, "x": 2, "z": 3}


# ---------------------------------------------------------------- joins and reshaping


def test_natural_left_join_matches_null_keys(spark):
    left = spark.createDataFrame([("a", None), ("b", 1)], "k string, j int")
    right = spark.createDataFrame([("a", None, 10), ("b", 2, 20)], "k string, j int, v int")
    got = sorted((r.k, r.v) for r in natural_left_join(left, right).collect())
    assert got == [("a", 10), ("b", None)]


def test_first_match_join_keeps_row_count(spark):
    left = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    right = spark.createDataFrame([("a", 2.0, 1.0), ("a", 1.0, 5.0), ("a", 1.0, 3.0), ("b", None, 1.0)],
                                  "k string, lng double, lat double")
    got = sorted(tuple(r) for r in first_match_join(left, right, ["k"], ["lng", "lat"]).collect())
    assert got == [("a", 1.0, 3.0), ("b", None, None), ("c", None, None)]


def test_reshape(spark):
    df = spark.createDataFrame([("s", 1.0, None, ["a", "a"]), ("t", None, 2.0, None)],
                               "id string, xper double, xmed double, tags array<string>")
    long = unpivot_measures(df, ["id"], ["xper", "xmed"], "kind", "pct", {"xper": "personal", "xmed": "medical"})
    assert sorted((r.id, r.kind, r.pct) for r in long.collect()) == sorted(
        [("s", "personal", 1.0), ("s", "medical", None), ("t", "personal", None), ("t", "medical", 2.0)]
    )
    assert [r.tags for r in explode_tags(df, "tags").collect()] == ["a", "a"]
    assert select_range(df, "xper", "tags") == ["xper", "xmed", "tags"]


# ---------------------------------------------------------------- connected cells


def brute_components(cells):
    cells = set(cells)
    label = {}
    for start in sorted(cells):
        if start in label:
            continue
        comp, queue = [], deque([start])
        label[start] = None
        while queue:
            cx, cy = queue.popleft()
            comp.append((cx, cy))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (cx + dx, cy + dy)
                    if nb in cells and nb not in label:
                        label[nb] = None
                        queue.append(nb)
        root = min(comp)
        for c in comp:
            label[c] = (root, len(comp))
    return label


# ---------------------------------------------------------------- point in polygon


def ring(region, ring_id, coords):
    pts = coords + [coords[0]]
    return [(region, ring_id, i, float(x), float(y)) for i, (x, y) in enumerate(pts)]


def brute_inside(x, y, edges):
    crossings = 0
    for x1, y1, x2, y2 in edges:
        if y1 == y2:
            continue
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            crossings += 1
    return crossings % 2 == 1


def test_locate_points_holes_islands_borders(spark):
    # Region 1: square 0..10 with a lake hole 3..7 and an island 4..6 inside the hole.
    # Region 2: the square 10..20 sharing the border x = 10.  Region 3: a triangle.
    verts = (
        ring(1, 0, [(0, 0), (10, 0), (10, 10), (0, 10)])
        + ring(1, 1, [(3, 3), (7, 3), (7, 7), (3, 7)])
        + ring(1, 2, [(4, 4), (6, 4), (6, 6), (4, 6)])
        + ring(2, 0, [(10, 0), (20, 0), (20, 10), (10, 10)])
        + ring(3, 0, [(30, 0), (40, 0), (35, 8)])
    )
    vdf = spark.createDataFrame(verts, "region_id int, ring_id int, seq int, x double, y double")
    edges = ring_edges(vdf, ["region_id"])
    rng = random.Random(9)
    pts = [(rng.uniform(-5, 45), rng.uniform(-5, 15)) for _ in range(400)]
    pts += [(1.0, 1.0), (5.0, 5.0), (3.5, 5.0), (10.0, 5.0), (35.0, 7.9), (50.0, 50.0), (1.0, 1.0)]
    pdf = spark.createDataFrame(pts, "x double, y double")
    got = {}
    for r in locate_points(pdf, edges, ["region_id"], cell=2.0).collect():
        got.setdefault((r.x, r.y), set()).add(r.region_id)
        assert r.weight == pts.count((r.x, r.y))
    by_region = {}
    for e in edges.collect():
        by_region.setdefault(e.region_id, []).append((e.x1, e.y1, e.x2, e.y2))
    for x, y in set(pts):
        expected = {reg for reg, es in by_region.items() if brute_inside(x, y, es)} or {None}
        assert got[(x, y)] == expected, (x, y)
    assert got[(5.0, 5.0)] == {1} and got[(3.5, 5.0)] == {None} and got[(50.0, 50.0)] == {None}


# ---------------------------------------------------------------- properties of the cleaning


def test_clean_rates_idempotent_and_partition_independent(spark):
    raw = schools.schools(spark, data_folder("odd"))
    once = schools.clean_rate_rows(raw)
    twice = schools.clean_rate_rows(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    a = schools.state_means(once, "mmr", "m").collect()
    b = schools.state_means(schools.clean_rate_rows(raw.repartition(13, "name")), "mmr", "m").collect()
    assert sorted((r.state, round(r.m, 9), r.position) for r in a) == sorted(
        (r.state, round(r.m, 9), r.position) for r in b
    )


def test_points_off_the_map_are_outside(spark):
    """A unit square, one point in it and several that no map has."""
    corners = [(1, 0, 0, 0.0, 0.0), (1, 0, 1, 1.0, 0.0), (1, 0, 2, 1.0, 1.0), (1, 0, 3, 0.0, 1.0), (1, 0, 4, 0.0, 0.0)]
    edges = ring_edges(spark.createDataFrame(corners, "region_id int, ring_id int, seq int, x double, y double"))
    far = [(float("nan"), 0.5), (float("inf"), 0.5), (0.5, -float("inf")), (1e13, 0.5), (0.5, 1e300), (5.0, 5.0)]
    points = spark.createDataFrame([(0.5, 0.5), *far, far[0]], "x double, y double")
    rows = locate_points(points, edges, ["region_id"]).collect()
    assert sum(r.weight for r in rows if r.region_id is None) == len(far) + 1
    assert [(r.x, r.weight) for r in rows if r.region_id == 1] == [(0.5, 1)]


@pytest.mark.parametrize("values", [[80, 85, 90, 95], [76.0, 99.5], [-3, -2.5, 0, 0, 0.001, 12, 1200], [80.0] * 7 + [81, 99, 100]])
def test_both_densities_agree_on_few_values(spark, values):
    df = spark.createDataFrame([("a", float(v)) for v in values] + [("b", 1.0), ("b", 2.0)], "g string, v double")
    _, want = brute_density([float(v) for v in values])
    for density, error in ((kernel_density, 1e-9), (approx_kernel_density, 0.01)):
        got = density(df, "v", by=["g"]).filter("g = 'a'").orderBy("grid_index").collect()
        assert max(abs(r.density - w) for r, w in zip(got, want, strict=True)) <= error * max(want)


def test_grouped_summaries_do_not_gather_a_group_in_one_task(spark):
    df = spark.range(1000).selectExpr("'one' as g", "cast(id % 90 as double) as v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (histogram(df, "v", 10, by=["g"]), approx_kernel_density(df, "v", by=["g"])):
            plan = job._jdf.queryExecution().executedPlan().toString()
            for branch in plan.split("Exchange hashpartitioning(g#")[1:]:
                keys, _, below = branch.partition("\n")
                # Only partial sums may be dealt by group alone, never the values.
                assert ", __" in keys or ", bin" in keys or "HashAggregate" in below.split("\n")[0] or "__in" in below or "__r" in keys, branch[:300]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
