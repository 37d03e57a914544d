-- Mean MMR and schools per county polygon, by where each school's point lies.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
),
points AS (SELECT * FROM clean WHERE lng IS NOT NULL AND lat IS NOT NULL),
pts AS (SELECT row_number() OVER () AS pid, lng AS x, lat AS y, mmr FROM points),
edges AS (
    SELECT statefp, region_id, level, name, ring_id, seq, x1, y1, x2, y2
    FROM (
        SELECT statefp, region_id, level, name, ring_id, seq, x AS x1, y AS y1,
               lead(x) OVER w AS x2, lead(y) OVER w AS y2, lead(seq) OVER w AS next_seq
        FROM boundary_vertices
        WINDOW w AS (PARTITION BY region_id, ring_id ORDER BY seq)
    )
    WHERE next_seq = seq + 1
),
inside AS (
    SELECT p.pid, e.statefp, e.region_id, e.name AS region_name
    FROM pts p JOIN edges e
      ON e.level = 'county' AND e.y1 <> e.y2
     AND (e.y1 > p.y) <> (e.y2 > p.y)
     AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY p.pid, e.statefp, e.region_id, e.name
    HAVING count(*) % 2 = 1
)
SELECT i.statefp, i.region_id, i.region_name AS county_name, CAST(count(*) AS BIGINT) AS n_schools,
       CAST(count(p.mmr) AS BIGINT) AS n_with_mmr, avg(p.mmr) AS mean_mmr,
       CASE WHEN count(p.mmr) > 0 THEN CAST(count_if(p.mmr < 95) AS DOUBLE) / CAST(count(p.mmr) AS DOUBLE) END AS share_below
FROM pts p JOIN inside i ON p.pid = i.pid
GROUP BY i.statefp, i.region_id, i.region_name
