-- Per state and county, mean MMR rate in 2017-18 and in 2018-19 and the change between them.
WITH rows AS (
    SELECT DISTINCT state, county, name, type, enroll,
           CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
           CASE WHEN regexp_full_match(replace(trim(school_year), '/', '-'), '\d{4}-\d{2}')
                THEN replace(trim(school_year), '/', '-') END AS school_year
    FROM school_reports
),
agg AS (
    SELECT state, county,
           count(*) FILTER (WHERE school_year = '2017-18') AS n_earlier,
           avg(mmr) FILTER (WHERE school_year = '2017-18') AS mean_mmr_earlier,
           count(*) FILTER (WHERE school_year = '2018-19') AS n_later,
           avg(mmr) FILTER (WHERE school_year = '2018-19') AS mean_mmr_later
    FROM rows WHERE school_year IN ('2017-18', '2018-19') GROUP BY state, county
)
SELECT state, county, '2017-18' AS earlier_year, CAST(n_earlier AS BIGINT) AS n_earlier, mean_mmr_earlier,
       '2018-19' AS later_year, CAST(n_later AS BIGINT) AS n_later, mean_mmr_later,
       mean_mmr_later - mean_mmr_earlier AS change
FROM agg
