-- Mean MMR per state, states without a rate dropped, position by mean descending then state.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
)
SELECT state, avg(mmr) AS mean_mmr_rate,
       CAST(row_number() OVER (ORDER BY avg(mmr) DESC, state ASC NULLS LAST) AS INTEGER) AS position
FROM clean
GROUP BY state
HAVING count(mmr) > 0
