-- The 13 lowest state MMR means, ties at the cut kept.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
),
means AS (SELECT state, avg(mmr) AS mean_mmr_rate FROM clean GROUP BY state HAVING count(mmr) > 0),
ranked AS (SELECT state, mean_mmr_rate, CAST(rank() OVER (ORDER BY mean_mmr_rate ASC) AS INTEGER) AS rank FROM means)
SELECT state, mean_mmr_rate, rank FROM ranked WHERE rank <= 13
