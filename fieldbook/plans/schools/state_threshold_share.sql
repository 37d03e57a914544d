-- Per state: rows below, at and above 95 MMR, missing ones, and shares of rows with a value.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
),
counts AS (
    SELECT state, count(*) AS n_total, count(CASE WHEN mmr < 95 THEN 1 END) AS n_below, count(CASE WHEN mmr = 95 THEN 1 END) AS n_at,
           count(CASE WHEN mmr > 95 THEN 1 END) AS n_above, count(CASE WHEN mmr IS NULL THEN 1 END) AS n_missing
    FROM clean GROUP BY state
)
SELECT state, CAST(n_total AS BIGINT) AS n_total, CAST(n_below AS BIGINT) AS n_below,
       CAST(n_at AS BIGINT) AS n_at, CAST(n_above AS BIGINT) AS n_above,
       CAST(n_missing AS BIGINT) AS n_missing,
       CASE WHEN n_total - n_missing > 0 THEN CAST(n_below AS DOUBLE) / CAST(n_total - n_missing AS DOUBLE) END AS share_below,
       CASE WHEN n_total - n_missing > 0 THEN CAST(n_above AS DOUBLE) / CAST(n_total - n_missing AS DOUBLE) END AS share_above
FROM counts
