-- Pupils to vaccinate per county until each of its schools reaches 95 percent.
WITH rows AS (
    SELECT DISTINCT state, name, county, type, enroll,
           CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr
    FROM school_reports
),
named AS (
    SELECT state, enroll, mmr, enroll IS NOT NULL AND mmr IS NOT NULL AS counted,
           nullif(regexp_replace(regexp_replace(lower(county), '^\s+|\s+$', '', 'g'), '(\S)\s+county$', '\1'), '') AS county
    FROM rows
),
sums AS (
    SELECT state, county, count(*) AS n_schools, count(*) FILTER (counted) AS n_counted,
           CAST(sum(enroll) FILTER (counted) AS BIGINT) AS enrolled,
           sum(enroll * (100 - mmr) / 100) AS unvaccinated,
           CASE WHEN count(*) FILTER (counted) > 0
                THEN coalesce(sum(enroll * (95 - mmr) / 100) FILTER (mmr < 95), 0) END AS catch_up
    FROM named GROUP BY state, county
)
SELECT *, CASE WHEN enrolled <> 0 THEN 100 - 100 * unvaccinated / enrolled END AS weighted_rate
FROM sums
