-- Clean rates: eight columns, unreported (negative) or NaN rates null, exact repeats removed.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
)
SELECT state, name, type, enroll, mmr, overall, lng, lat FROM clean
