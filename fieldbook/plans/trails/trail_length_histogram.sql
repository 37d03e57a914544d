-- Histogram of total trail length per general region, 20 equal-width bins, empty bins included.
WITH parsed AS (
    SELECT name, features, length AS length_text, gain AS gain_text, highpoint AS highpoint_text,
           rating AS rating_text,
           CASE WHEN regexp_full_match(trim(gain), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(gain) AS DOUBLE) END AS gain,
           CASE WHEN regexp_full_match(trim(highpoint), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(highpoint) AS DOUBLE) END AS highpoint,
           CASE WHEN regexp_full_match(trim(rating), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
           CASE WHEN contains(length, 'roundtrip') THEN 'roundtrip'
                WHEN contains(length, 'one-way') THEN 'one-way'
                WHEN contains(length, 'of trails') THEN 'trails' END AS trip,
           trim(regexp_replace(length, '(\d+[.]\d+).*', '\1')) AS miles_text,
           regexp_replace(location, '(.*)\s--.*', '\1') AS location_general
    FROM trails
),
clean AS (
    SELECT name, gain, highpoint, rating, features,
           CASE WHEN trip IS NOT NULL AND regexp_full_match(miles_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(miles_text AS DOUBLE) * (CAST(trip = 'one-way' AS INTEGER) + 1) END AS length_total,
           location_general, trip, length_text, gain_text, highpoint_text, rating_text
    FROM parsed
),
vals AS (SELECT location_general, length_total AS x FROM clean WHERE length_total IS NOT NULL),
stats AS (
    SELECT location_general, min(x) AS mn, max(x) AS mx,
           CASE WHEN max(x) = min(x) THEN 0.1 ELSE (max(x) - min(x)) / 19 END AS w
    FROM vals GROUP BY location_general
),
frame AS (SELECT location_general, mn, mx, w, w / 2 + floor((mn - w / 2) / w) * w AS origin FROM stats),
binned AS (
    SELECT v.location_general, CAST(greatest(0, ceil((v.x - f.origin) / f.w - 1e-8) - 1) AS INTEGER) AS bin
    FROM vals v JOIN frame f ON v.location_general IS NOT DISTINCT FROM f.location_general
),
grid AS (
    SELECT location_general, origin, w,
           unnest(generate_series(0, CAST(greatest(0, ceil((mx - origin) / w - 1e-8) - 1) AS BIGINT))) AS bin
    FROM frame
),
counts AS (SELECT location_general, bin, count(*) AS n FROM binned GROUP BY location_general, bin)
SELECT g.location_general, CAST(g.bin AS INTEGER) AS bin, g.origin + g.bin * g.w AS bin_start,
       g.origin + g.bin * g.w + g.w AS bin_end, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c
  ON g.location_general IS NOT DISTINCT FROM c.location_general AND g.bin = c.bin
