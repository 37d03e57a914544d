-- Per state: rows, rows without MMR, and the mean that is null once any rate is missing.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
)
SELECT state, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(CASE WHEN mmr IS NULL THEN 1 END) AS BIGINT) AS n_missing,
       CASE WHEN count(mmr) = count(*) THEN avg(mmr) END AS strict_mean_mmr
FROM clean
GROUP BY state
