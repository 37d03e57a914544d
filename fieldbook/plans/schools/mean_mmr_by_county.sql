-- Mean MMR per state and county text, over single-state style rows.
WITH rows AS (
    SELECT DISTINCT state, name, county, type, enroll,
           CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr
    FROM school_reports
)
SELECT state, county, CAST(count(*) AS BIGINT) AS n, avg(mmr) AS mean_mmr_rate
FROM rows
GROUP BY state, county
