-- One row per school (six columns), with the smallest (lng, lat) among its clean rows that have both.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
),
schools AS (SELECT DISTINCT state, name, type, enroll, mmr, overall FROM clean),
first_lng AS (
    SELECT state, name, type, enroll, mmr, overall, min(lng) AS lng
    FROM clean WHERE lng IS NOT NULL AND lat IS NOT NULL
    GROUP BY state, name, type, enroll, mmr, overall
),
first_pair AS (
    SELECT f.state, f.name, f.type, f.enroll, f.mmr, f.overall, f.lng, min(c.lat) AS lat
    FROM first_lng f JOIN clean c
      ON f.state IS NOT DISTINCT FROM c.state AND f.name IS NOT DISTINCT FROM c.name
     AND f.type IS NOT DISTINCT FROM c.type AND f.enroll IS NOT DISTINCT FROM c.enroll
     AND f.mmr IS NOT DISTINCT FROM c.mmr AND f.overall IS NOT DISTINCT FROM c.overall
     AND f.lng = c.lng
    WHERE c.lat IS NOT NULL
    GROUP BY f.state, f.name, f.type, f.enroll, f.mmr, f.overall, f.lng
)
SELECT s.state, s.name, s.type, s.enroll, s.mmr, s.overall, p.lng, p.lat
FROM schools s LEFT JOIN first_pair p
  ON s.state IS NOT DISTINCT FROM p.state AND s.name IS NOT DISTINCT FROM p.name
 AND s.type IS NOT DISTINCT FROM p.type AND s.enroll IS NOT DISTINCT FROM p.enroll
 AND s.mmr IS NOT DISTINCT FROM p.mmr AND s.overall IS NOT DISTINCT FROM p.overall
