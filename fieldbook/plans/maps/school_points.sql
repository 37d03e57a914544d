-- Clean rows with both coordinates, plus the EPSG:4326 point.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
),
points AS (SELECT * FROM clean WHERE lng IS NOT NULL AND lat IS NOT NULL)
SELECT state, name, type, enroll, mmr, overall, lng, lat,
       struct_pack(x := lng, y := lat, srid := CAST(4326 AS INTEGER)) AS geometry
FROM points
