-- Scatter views reduced to grid cells: points and mean colour value per type and cell.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
)
SELECT 'mmr_by_enroll' AS view, type, CAST(floor(enroll / 50.0) AS BIGINT) AS x_cell,
       CAST(floor(mmr / 1.0) AS BIGINT) AS y_cell, CAST(count(*) AS BIGINT) AS n, avg(overall) AS mean_z
FROM clean WHERE enroll IS NOT NULL AND mmr IS NOT NULL
GROUP BY type, floor(enroll / 50.0), floor(mmr / 1.0)
UNION ALL
SELECT 'enroll_by_overall' AS view, type, CAST(floor(overall / 1.0) AS BIGINT) AS x_cell,
       CAST(floor(enroll / 50.0) AS BIGINT) AS y_cell, CAST(count(*) AS BIGINT) AS n, avg(mmr) AS mean_z
FROM clean WHERE overall IS NOT NULL AND enroll IS NOT NULL
GROUP BY type, floor(overall / 1.0), floor(enroll / 50.0)
