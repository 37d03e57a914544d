-- Washington's table: mmr holds the cleaned overall rate, overall stays as given.
SELECT DISTINCT
    state, name, county, type,
    CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS mmr,
    overall
FROM school_reports
WHERE state = 'Washington'
