-- Types by mean MMR ascending (nulls last), with the one-decimal label.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
),
means AS (SELECT type, avg(mmr) AS mean_mmr_rate FROM clean WHERE type IS NOT NULL GROUP BY type)
SELECT type, mean_mmr_rate,
       CAST(CAST(round_even(mean_mmr_rate, 1) AS DECIMAL(38, 1)) AS VARCHAR) AS mmr_type_one_dig,
       CAST(row_number() OVER (ORDER BY mean_mmr_rate ASC NULLS LAST, type ASC NULLS LAST) AS INTEGER) AS type_order
FROM means
