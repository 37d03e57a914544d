-- Each state's mean beside the mean of state means and the chart label.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
),
means AS (SELECT state, avg(mmr) AS mean_mmr_rate FROM clean GROUP BY state HAVING count(mmr) > 0),
bench AS (SELECT avg(mean_mmr_rate) AS benchmark FROM means)
SELECT state, mean_mmr_rate, (SELECT benchmark FROM bench) AS benchmark,
       'Mean U.S. Rate (' || CAST(CAST(round_even((SELECT benchmark FROM bench), 0) AS BIGINT) AS VARCHAR) || ')'
           AS benchmark_label,
       mean_mmr_rate < (SELECT benchmark FROM bench) AS below_benchmark
FROM means
