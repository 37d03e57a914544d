-- Rows per state and range, fixed range order and % labels, states stacked in descending order.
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
counts AS (
    SELECT state, exempt_ranges, count(*) AS n FROM ex WHERE exempt_ranges IS NOT NULL
    GROUP BY state, exempt_ranges
)
SELECT state, exempt_ranges || '%' AS range_label,
       CAST(CASE exempt_ranges WHEN 'Less than 1' THEN 1 WHEN '2 to 5' THEN 2 WHEN '6 to 10' THEN 3
            WHEN '11 to 25' THEN 4 WHEN '26 to 50' THEN 5 WHEN 'More than 50' THEN 6 END AS INTEGER) AS range_order,
       CAST(n AS BIGINT) AS n,
       CAST(sum(n) OVER (PARTITION BY exempt_ranges ORDER BY state DESC
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS BIGINT) AS bar_start,
       CAST(sum(n) OVER (PARTITION BY exempt_ranges ORDER BY state DESC
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS bar_end
FROM counts
