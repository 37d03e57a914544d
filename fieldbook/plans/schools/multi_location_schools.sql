-- Schools in clean rates with more than one location.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
)
SELECT state, name, type, enroll, mmr, overall,
       CAST(count(*) AS BIGINT) AS n_locations,
       min(lng) AS min_lng, max(lng) AS max_lng, min(lat) AS min_lat, max(lat) AS max_lat
FROM clean
GROUP BY state, name, type, enroll, mmr, overall
HAVING count(*) > 1
