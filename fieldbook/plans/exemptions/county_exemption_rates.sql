-- Enrollment-weighted personal and medical exemption percent per state and county.
WITH rows AS (
    SELECT DISTINCT state, county, name, type,
           CASE WHEN enroll >= 0 THEN enroll END AS enroll,
           CASE WHEN xper >= 0 AND NOT isnan(xper) AND xper <= 100 THEN xper END AS xper,
           CASE WHEN xmed >= 0 AND NOT isnan(xmed) AND xmed <= 100 THEN xmed END AS xmed
    FROM school_reports
),
agg AS (
    SELECT state, county, count(*) AS n_schools,
           count(*) FILTER (WHERE enroll IS NOT NULL AND xper IS NOT NULL) AS n_personal,
           sum(enroll) FILTER (WHERE xper IS NOT NULL) AS personal_enrolled,
           sum(xper * enroll / 100.0) AS personal_exempt,
           count(*) FILTER (WHERE enroll IS NOT NULL AND xmed IS NOT NULL) AS n_medical,
           sum(enroll) FILTER (WHERE xmed IS NOT NULL) AS medical_enrolled,
           sum(xmed * enroll / 100.0) AS medical_exempt
    FROM rows GROUP BY state, county
)
SELECT state, county, CAST(n_schools AS BIGINT) AS n_schools,
       CAST(n_personal AS BIGINT) AS n_personal, CAST(personal_enrolled AS BIGINT) AS personal_enrolled,
       personal_exempt,
       CAST(n_medical AS BIGINT) AS n_medical, CAST(medical_enrolled AS BIGINT) AS medical_enrolled,
       medical_exempt,
       CASE WHEN personal_enrolled > 0 THEN 100.0 * personal_exempt / personal_enrolled END AS personal_percent,
       CASE WHEN medical_enrolled > 0 THEN 100.0 * medical_exempt / medical_enrolled END AS medical_percent
FROM agg
