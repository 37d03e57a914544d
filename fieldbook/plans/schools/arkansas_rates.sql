-- Arkansas's table with county, enrollment and a cleaned MMR rate.
SELECT DISTINCT
    state, name, county, type, enroll,
    CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr
FROM school_reports
WHERE state = 'Arkansas'
