-- Map layers below and above 95 MMR: national below, and both layers for Washington and Arkansas.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
),
points AS (SELECT * FROM clean WHERE lng IS NOT NULL AND lat IS NOT NULL),
layered AS (
    SELECT *, CASE WHEN mmr < 95 THEN 'below' WHEN mmr > 95 THEN 'above' END AS layer FROM points
)
SELECT 'national' AS scope, layer, state, name, type, mmr, lng AS x, lat AS y FROM layered WHERE layer = 'below'
UNION ALL
SELECT 'Washington' AS scope, layer, state, name, type, mmr, lng AS x, lat AS y
FROM layered WHERE layer IS NOT NULL AND state = 'Washington'
UNION ALL
SELECT 'Arkansas' AS scope, layer, state, name, type, mmr, lng AS x, lat AS y
FROM layered WHERE layer IS NOT NULL AND state = 'Arkansas'
