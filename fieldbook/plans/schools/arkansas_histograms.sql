-- Histograms of MMR and enrollment of the Arkansas table, 100 bins each, own range per measure.
WITH ark AS (
    SELECT DISTINCT state, name, county, type, enroll,
           CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr
    FROM school_reports WHERE state = 'Arkansas'
),
vals AS (
    SELECT 'mmr' AS measure, mmr AS x FROM ark WHERE mmr IS NOT NULL
    UNION ALL
    SELECT 'enroll' AS measure, CAST(enroll AS DOUBLE) AS x FROM ark WHERE enroll IS NOT NULL
),
stats AS (
    SELECT measure, min(x) AS mn, max(x) AS mx,
           CASE WHEN max(x) = min(x) THEN 0.1 ELSE (max(x) - min(x)) / 99 END AS w
    FROM vals GROUP BY measure
),
frame AS (SELECT measure, mn, mx, w, w / 2 + floor((mn - w / 2) / w) * w AS origin FROM stats),
binned AS (
    SELECT v.measure, CAST(greatest(0, ceil((v.x - f.origin) / f.w - 1e-8) - 1) AS INTEGER) AS bin
    FROM vals v JOIN frame f ON v.measure = f.measure
),
grid AS (
    SELECT measure, origin, w,
           unnest(generate_series(0, CAST(greatest(0, ceil((mx - origin) / w - 1e-8) - 1) AS BIGINT))) AS bin
    FROM frame
),
counts AS (SELECT measure, bin, count(*) AS n FROM binned GROUP BY measure, bin)
SELECT g.measure, CAST(g.bin AS INTEGER) AS bin, g.origin + g.bin * g.w AS bin_start,
       g.origin + g.bin * g.w + g.w AS bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c ON g.measure = c.measure AND g.bin = c.bin
