-- Estimated exempt students and the enrollment-weighted percent per state, type and exemption type.
WITH wide AS (
    SELECT state, name, type, enroll, xper, xmed FROM school_reports WHERE xper <= 100
),
long AS (
    SELECT state, name, type, enroll, 'personal' AS exemption_type, xper AS percent FROM wide
    UNION ALL
    SELECT state, name, type, enroll, 'medical' AS exemption_type, xmed AS percent FROM wide
),
ranged AS (
    SELECT DISTINCT state, name, type, enroll, exemption_type, percent,
           CASE WHEN percent < 1 THEN 'Less than 1'
                WHEN percent < 5 THEN '2 to 5'
                WHEN percent < 10 THEN '6 to 10'
                WHEN percent < 25 THEN '11 to 25'
                WHEN percent < 50 THEN '26 to 50'
                WHEN percent > 50 THEN 'More than 50' END AS exempt_ranges
    FROM long WHERE percent IS NOT NULL
),
ex AS (
    SELECT *, round_even(percent * enroll / 100, 0) AS number_of_exempt_students FROM ranged
),
agg AS (
    SELECT state, type, exemption_type, count(*) AS n_rows,
           count(number_of_exempt_students) AS n_counted,
           sum(number_of_exempt_students) AS exempt_students,
           sum(CASE WHEN number_of_exempt_students IS NOT NULL THEN enroll END) AS enrolled
    FROM ex GROUP BY state, type, exemption_type
)
SELECT state, type, exemption_type, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_counted AS BIGINT) AS n_counted,
       exempt_students, CAST(enrolled AS BIGINT) AS enrolled,
       CASE WHEN enrolled <> 0 THEN CAST(100.0 AS DOUBLE) * exempt_students / CAST(enrolled AS DOUBLE) END AS weighted_percent
FROM agg
