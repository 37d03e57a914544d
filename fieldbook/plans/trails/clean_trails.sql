-- Cleaned trails: numeric fields, total length, general region.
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
)
SELECT name, gain, highpoint, rating, features, length_total, location_general FROM clean
