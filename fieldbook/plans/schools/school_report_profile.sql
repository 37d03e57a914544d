-- Data-quality profile of the raw school records per state.
WITH distinct_rows AS (
    SELECT state, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM school_reports) GROUP BY state
),
profile AS (
    SELECT
        state,
        count(*) AS n_rows,
        count(CASE WHEN mmr < 0 THEN 1 END) AS n_mmr_unreported,
        count(CASE WHEN overall < 0 THEN 1 END) AS n_overall_unreported,
        count(CASE WHEN enroll IS NULL THEN 1 END) AS n_enroll_null,
        count(CASE WHEN type IS NULL THEN 1 END) AS n_type_null,
        count(CASE WHEN xper > 100 THEN 1 END) AS n_xper_over_100,
        count(CASE WHEN lat IS NULL OR lng IS NULL THEN 1 END) AS n_no_coords,
        count(CASE WHEN lat IS NOT NULL AND lng IS NOT NULL
                 AND (lat < -90 OR lat > 90 OR lng < -180 OR lng > 180 OR (lat = 0 AND lng = 0)) THEN 1 END) AS n_bad_coords,
        count(CASE WHEN xrel = 'TRUE' THEN 1 END) AS n_xrel_true
    FROM school_reports
    GROUP BY state
)
SELECT p.state,
       CAST(p.n_rows AS BIGINT) AS n_rows,
       CAST(p.n_rows - d.n_distinct AS BIGINT) AS n_repeats,
       CAST(n_mmr_unreported AS BIGINT) AS n_mmr_unreported,
       CAST(n_overall_unreported AS BIGINT) AS n_overall_unreported,
       CAST(n_enroll_null AS BIGINT) AS n_enroll_null,
       CAST(n_type_null AS BIGINT) AS n_type_null,
       CAST(n_xper_over_100 AS BIGINT) AS n_xper_over_100,
       CAST(n_no_coords AS BIGINT) AS n_no_coords,
       CAST(n_bad_coords AS BIGINT) AS n_bad_coords,
       CAST(n_xrel_true AS BIGINT) AS n_xrel_true
FROM profile p JOIN distinct_rows d ON p.state IS NOT DISTINCT FROM d.state
