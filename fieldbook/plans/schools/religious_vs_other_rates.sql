-- Mean rates of flagged schools against all others.
WITH rows AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        xrel
    FROM school_reports
)
SELECT coalesce(xrel = 'TRUE', false) AS flagged, CAST(count(*) AS BIGINT) AS n_rows,
       avg(mmr) AS mean_mmr, avg(overall) AS mean_overall
FROM rows
GROUP BY coalesce(xrel = 'TRUE', false)
