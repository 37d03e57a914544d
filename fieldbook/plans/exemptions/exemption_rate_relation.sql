-- How vaccination rates go with exemption percents, per state and (null state) overall.
WITH rows AS (
    SELECT DISTINCT state, name, type, enroll,
           CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
           CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
           xper, CASE WHEN NOT isnan(xmed) THEN xmed END AS xmed
    FROM school_reports WHERE xper <= 100
),
pairs AS (
    SELECT state, 'personal' AS exemption_type, 'mmr' AS measure, xper AS percent, mmr AS rate FROM rows
    UNION ALL SELECT state, 'personal', 'overall', xper, overall FROM rows
    UNION ALL SELECT state, 'medical', 'mmr', xmed, mmr FROM rows
    UNION ALL SELECT state, 'medical', 'overall', xmed, overall FROM rows
)
SELECT state, exemption_type, measure, count(*) AS n, avg(percent) AS mean_percent, avg(rate) AS mean_rate,
       CASE WHEN min(percent) < max(percent) THEN round(regr_slope(rate, percent), 12) END AS slope,
       CASE WHEN min(percent) < max(percent) AND min(rate) < max(rate) THEN round(corr(rate, percent), 12) END AS correlation
FROM pairs
WHERE percent IS NOT NULL AND rate IS NOT NULL
GROUP BY GROUPING SETS ((state, exemption_type, measure), (exemption_type, measure))
