-- Each school type's MMR rates against public schools, pooled and within the same states.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
),
rated AS (SELECT state, type, mmr FROM clean WHERE type IS NOT NULL AND mmr IS NOT NULL),
public AS (SELECT state, avg(mmr) AS public_mean, true AS found FROM rated WHERE type = 'Public' GROUP BY state)
SELECT r.type, count(*) AS n_schools,
       avg(r.mmr) - (SELECT avg(mmr) FROM rated WHERE type = 'Public') AS pooled_gap,
       count(DISTINCT CASE WHEN p.found THEN coalesce('=' || r.state, '') END) AS n_states,
       count(p.found) AS n_compared,
       avg(r.mmr - p.public_mean) AS state_gap
FROM rated r LEFT JOIN public p ON r.state IS NOT DISTINCT FROM p.state
WHERE r.type <> 'Public'
GROUP BY r.type
