-- Flagged schools with cleaned rates, repeats removed.
SELECT DISTINCT
    state, name, type, enroll,
    CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
    CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
    xrel
FROM school_reports
WHERE xrel = 'TRUE'
