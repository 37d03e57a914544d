-- Mean MMR per state and non-null type; null means stay.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
)
SELECT state, type, avg(mmr) AS mean_mmr_rate
FROM clean
WHERE type IS NOT NULL
GROUP BY state, type
