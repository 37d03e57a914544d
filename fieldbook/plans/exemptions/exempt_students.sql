-- The long exemptions table: personal and medical percents, range label, exempt head count.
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
)
SELECT state, name, type, enroll, exemption_type, percent, exempt_ranges, number_of_exempt_students FROM ex
