-- Clusters of touching hot cells (at least 5 points below 95 MMR in a 0.1 degree cell).
WITH RECURSIVE clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
),
points AS (SELECT * FROM clean WHERE lng IS NOT NULL AND lat IS NOT NULL),
cells AS (
    SELECT CAST(floor(lng * 10) AS BIGINT) AS cell_x, CAST(floor(lat * 10) AS BIGINT) AS cell_y,
           count(*) AS n_below
    FROM points WHERE mmr < 95
    GROUP BY 1, 2 HAVING count(*) >= 5
),
links AS (
    SELECT a.cell_x AS ax, a.cell_y AS ay, b.cell_x AS bx, b.cell_y AS bz
    FROM cells a JOIN cells b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
),
reach(ax, ay, bx, bz) AS (
    SELECT ax, ay, bx, bz FROM links
    UNION
    SELECT r.ax, r.ay, l.bx, l.bz FROM reach r JOIN links l ON r.bx = l.ax AND r.bz = l.ay
),
first_x AS (SELECT ax, ay, min(bx) AS mx FROM reach GROUP BY ax, ay),
root AS (
    SELECT f.ax, f.ay, f.mx AS cluster_x, min(r.bz) AS cluster_y
    FROM first_x f JOIN reach r ON f.ax = r.ax AND f.ay = r.ay AND r.bx = f.mx
    GROUP BY f.ax, f.ay, f.mx
),
labelled AS (
    SELECT c.cell_x, c.cell_y, c.n_below, r.cluster_x, r.cluster_y
    FROM cells c JOIN root r ON c.cell_x = r.ax AND c.cell_y = r.ay
)
SELECT cell_x, cell_y, CAST(n_below AS BIGINT) AS n_below, cluster_x, cluster_y,
       CAST(count(*) OVER (PARTITION BY cluster_x, cluster_y) AS BIGINT) AS cluster_cells,
       CAST(sum(n_below) OVER (PARTITION BY cluster_x, cluster_y) AS BIGINT) AS cluster_points
FROM labelled
