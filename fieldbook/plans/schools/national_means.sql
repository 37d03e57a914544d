-- Pooled national means, also rounded half-even to whole numbers.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
)
SELECT avg(mmr) AS mean_mmr_rate, avg(overall) AS mean_allvax_rate,
       round_even(avg(mmr), 0) AS mean_mmr_rounded, round_even(avg(overall), 0) AS mean_allvax_rounded
FROM clean
