-- Rates, share below the goal and exemptions of every state.
WITH clean AS (
    SELECT DISTINCT state, name, type, enroll,
           CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
           CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall, lng, lat
    FROM school_reports
),
rates AS (
    SELECT state, count(*) AS n_schools, avg(mmr) AS mean_mmr, avg(overall) AS mean_overall,
           count(mmr) AS n_with_mmr, count(*) FILTER (mmr < 95) AS n_below
    FROM clean GROUP BY state
),
wide AS (SELECT state, name, type, enroll, xper, xmed FROM school_reports WHERE xper <= 100),
personal AS (SELECT DISTINCT state, name, type, enroll, xper FROM wide),
medical AS (SELECT DISTINCT state, name, type, enroll, xmed FROM wide WHERE xmed IS NOT NULL),
sheet AS (
    SELECT r.*,
           (SELECT count(*) FROM personal p WHERE p.state = r.state) AS personal_rows,
           (SELECT count(*) FROM medical m WHERE m.state = r.state) AS medical_rows,
           (SELECT count(*) FROM school_reports s WHERE s.state = r.state AND s.xrel = 'TRUE') AS religious_rows
    FROM rates r
)
SELECT state, n_schools, mean_mmr, mean_overall, n_with_mmr, n_below,
       CASE WHEN n_with_mmr > 0
            THEN CAST(CAST(round_even(100.0 * n_below / n_with_mmr, 0) AS BIGINT) AS VARCHAR) || '%' END AS below_label,
       personal_rows, medical_rows, religious_rows,
       CAST((personal_rows > 0)::INT + (medical_rows > 0)::INT + (religious_rows > 0)::INT AS INTEGER) AS exemption_kinds
FROM sheet
