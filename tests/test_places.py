"""Nearest counties, clusters of neighbouring counties and outreach sites, against plain searches."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from folders import data_folder
from fieldbook.operators import nearest
from fieldbook.operators.spatial import locate_points, ring_edges
from fieldbook.plans.maps import county_polygon_means, region_edges, school_points
from fieldbook.plans.maps.counties import (
    COUNTY,
    assigned_counties,
    local_clusters,
    low_rate_counties,
    school_county_assignment,
    shared_edges,
)
from fieldbook.plans.maps.outreach import best_sites, outreach_sites


def square(region, ring, x, y, size):
    corners = [(0, 0), (size, 0), (size, size), (0, size), (0, 0)]
    return [("01", region, f"county {region}", ring, i, float(x + a), float(y + b)) for i, (a, b) in enumerate(corners)]


def outlines(spark, *rings):
    vertices = "statefp string, region_id int, county_name string, ring_id int, seq int, x double, y double"
    return ring_edges(spark.createDataFrame([v for ring in rings for v in ring], vertices))


def distance(x, y, e):
    dx, dy = e.x2 - e.x1, e.y2 - e.y1
    along = max(0.0, min(1.0, ((x - e.x1) * dx + (y - e.y1) * dy) / (dx * dx + dy * dy)))
    return math.hypot(x - e.x1 - along * dx, y - e.y1 - along * dy)


def inside(x, y, edges):
    return sum((e.y1 > y) != (e.y2 > y) and x < e.x1 + (y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) for e in edges) % 2


def by_all_edges(places, edges):
    regions = defaultdict(list)
    for e in edges:
        regions[e.region_id].append(e)
    out = {}
    for x, y in places:
        for method, a, b in (("inside", x, y), ("swapped", y, x)):
            hit = [r for r, own in regions.items() if inside(a, b, own)]
            if hit:
                out[x, y] = (method, min(hit), 0.0)
                break
        else:
            far = {r: min(distance(x, y, e) for e in own) for r, own in regions.items()}
            least = min(far.values())
            out[x, y] = ("nearest", min(r for r, d in far.items() if d <= least + 1e-9), pytest.approx(least))
    return out


def found(spark, places, edges):
    rows = assigned_counties(spark.createDataFrame(places, "lng double, lat double"), edges).collect()
    assert len(rows) == len(places)
    return {(r.lng, r.lat): (r.method, r.region_id, r.distance) for r in rows}


def test_places_match_a_search_over_all_edges(spark):
    # Region 3 has a hole with an island; 4 lies far off; a long edge passes cells without a vertex.
    edges = outlines(
        spark, square(3, 0, 0, 10, 4), square(3, 1, 1, 11, 2), square(3, 2, 1.75, 11.75, 0.5), square(2, 0, 4, 10, 4),
        square(4, 0, 100, 50, 0.01), square(5, 0, -60, 20, 30),
    )
    rng = random.Random(3)
    places = [(rng.uniform(-80, 120), rng.uniform(-20, 60)) for _ in range(150)]
    places += [(rng.uniform(0, 9), rng.uniform(9, 15)) for _ in range(100)]
    places += [(12.0, 1.5), (0.0, 0.0), (4.0, 9.0), (4.0, 15.0), (1.5, 11.5), (9000.0, -9000.0), (-1e15, 3.0)]
    assert found(spark, places, edges) == by_all_edges(places, edges.collect())


def test_real_outlines_match_a_search_over_all_edges(spark):
    edges = region_edges(spark, data_folder("sf0.001"), "county").withColumnRenamed("name", "county_name")
    edges = edges.select(*COUNTY, "x1", "y1", "x2", "y2")
    rng = random.Random(4)
    places = [(rng.uniform(-130, -60), rng.uniform(20, 55)) for _ in range(60)] + [(0.0, 0.0), (47.5, -120.5)]
    assert found(spark, places, edges) == by_all_edges(places, edges.collect())


def test_points_of_a_crowded_cell_are_cut_into_slices(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SLICE_POINTS", 4)
    edges = outlines(spark, square(1, 0, 0.0, 0.0, 1.0), square(2, 0, 5.0, 0.0, 1.0))
    points = spark.range(40).selectExpr("2.0 + id * 0.05 AS x", "0.5D AS y").selectExpr("double(x) AS x", "y")
    rows = nearest.nearest_region(points, edges, "region_id").collect()
    assert len(rows) == 40
    assert all(r.region_id == (1 if r.x <= 3 + 1e-9 else 2) for r in rows)
    assert all(abs(r.distance - min(r.x - 1, 5 - r.x)) < 1e-9 for r in rows)


def test_points_are_not_gathered_by_region(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        points = spark.range(40).selectExpr("id / 20 AS x", "0.5D AS y")
        located = locate_points(points, outlines(spark, square(1, 0, 0.0, 0.0, 1.0)), ["region_id"])
        plan = located.select("x", "region_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    outer = [line for line in plan.splitlines() if "LeftOuter" in line]
    assert outer and all("BroadcastHashJoin" in line for line in outer)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_every_school_point_keeps_its_row(spark, dataset):
    folder = data_folder(dataset)
    got = school_county_assignment(spark, folder).collect()
    points = school_points(spark, folder).drop("geometry").collect()
    assert Counter(map(str, (r[:8] for r in got))) == Counter(map(str, (tuple(r) for r in points)))
    for r in got:
        finite = math.isfinite(r.lng) and math.isfinite(r.lat)
        assert (r.method is not None) == finite == (r.distance is not None) == (r.region_id is not None)


def test_neighbours_share_an_edge(spark):
    # 1 and 2 share a side and so do 2 and 3; 4 touches 3 at a corner; 5 fills the hole of 6.
    edges = outlines(
        spark, square(1, 0, 0, 0, 1), square(2, 0, 1, 0, 1), square(3, 0, 2, 0, 1), square(4, 0, 3, 1, 1),
        square(6, 0, 10, 10, 3), square(6, 1, 11, 11, 1), square(5, 0, 11, 11, 1)[::-1],
    )
    pairs = shared_edges(edges)
    assert sorted(map(tuple, pairs.collect())) == [(1, 2), (2, 1), (2, 3), (3, 2), (5, 6), (6, 5)]
    rates = {1: 90.0, 2: 80.0, 3: 97.0, 4: 96.0, 5: None, 6: 98.0}
    means = spark.createDataFrame(
        [("01", r, str(r), m) for r, m in rates.items()], "statefp string, region_id int, county_name string, mean_mmr double"
    )
    got = {r.region_id: r for r in local_clusters(means, pairs).collect()}
    assert {k: (r.n_neighbours, round(r.local_mean, 6)) for k, r in got.items()} == {
        1: (1, 85.0), 2: (2, 89.0), 3: (1, 88.5), 4: (0, 96.0), 6: (0, 98.0)
    }
    # Mean 92.2 and standard deviation sqrt(44.96) of five counties; county 1 averages over two.
    assert got[1].z_score == pytest.approx((85 - 92.2) / math.sqrt(44.96 * 3 / (2 * 4)))
    assert not got[1].low_cluster and got[4].z_score > 0
    alike = local_clusters(means.filter("region_id = 4"), pairs).collect()
    assert [(r.z_score, r.low_cluster) for r in alike] == [(None, None)]


def test_every_rated_county_is_scored(spark):
    folder = data_folder("sf0.01")
    rated = {r.region_id for r in county_polygon_means(spark, folder).filter("mean_mmr IS NOT NULL").collect()}
    got = low_rate_counties(spark, folder).collect()
    assert sorted(r.region_id for r in got) == sorted(rated)
    assert any(r.n_neighbours > 1 for r in got)


def greedy(points, sites):
    """Choose sites for one state's cells by trying every cell each time."""
    cells, reached, out = Counter(points), set(), []
    for number in range(1, sites + 1):
        def new(site):
            return sum(n for (x, y), n in cells.items()
                       if (x, y) not in reached and abs(x - site[0]) <= 1 and abs(y - site[1]) <= 1)
        site = min(cells, key=lambda s: (-new(s), s))
        if not new(site):
            break
        n_new = new(site)
        reached |= {c for c in cells if abs(c[0] - site[0]) <= 1 and abs(c[1] - site[1]) <= 1}
        out.append((number, *site, n_new, sum(cells[c] for c in reached) / len(points)))
    return out


@pytest.mark.parametrize("sites", [1, 4])
def test_sites_match_a_search_over_all_cells(spark, sites):
    rng = random.Random(6)
    states = {
        "dense": [(rng.randrange(25), rng.randrange(25)) for _ in range(900)],
        "thin": [(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(300)],
        "one": [(7, 7)] * 3,
        None: [(0, 0), (1, 1), (5, 5)],
    }
    rows = [(state, (x + 0.5) / 10, (y + 0.5) / 10) for state, points in states.items() for x, y in points]
    got = defaultdict(list)
    for r in best_sites(spark.createDataFrame(rows, "state string, lng double, lat double"), sites).orderBy("site_no").collect():
        got[r.state].append(tuple(r)[1:])
    assert got == {state: greedy(points, sites) for state, points in states.items()}


def test_sites_of_schools(spark):
    got = outreach_sites(spark, data_folder("odd")).collect()
    assert got and all(0 < r.reached_share <= 1 and r.site_no <= 10 for r in got)
