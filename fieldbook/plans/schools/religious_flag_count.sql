-- Raw rows by whether the religious exemption flag is exactly TRUE.
SELECT xrel = 'TRUE' AS matches, CAST(count(*) AS BIGINT) AS n
FROM school_reports
GROUP BY xrel = 'TRUE'
