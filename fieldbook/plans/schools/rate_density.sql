-- Gaussian kernel density of MMR and all-vaccine rates above 75 on 512 points, summed over every value.
WITH clean AS (
    SELECT DISTINCT
        state, name, type, enroll,
        CASE WHEN mmr >= 0 AND NOT isnan(mmr) THEN mmr END AS mmr,
        CASE WHEN overall >= 0 AND NOT isnan(overall) THEN overall END AS overall,
        lng, lat
    FROM school_reports
),
vals AS (
    SELECT 'mmr' AS measure, mmr AS v FROM clean WHERE mmr > 75
    UNION ALL
    SELECT 'overall' AS measure, overall AS v FROM clean WHERE overall > 75
),
stats AS (
    SELECT measure, count(*) AS n, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx,
           quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
    FROM vals GROUP BY measure HAVING count(*) >= 2
),
lo AS (
    SELECT *,
           CASE WHEN least(sd, iqr / 1.34) <> 0 THEN least(sd, iqr / 1.34)
                WHEN sd <> 0 THEN sd
                WHEN abs(mn) <> 0 THEN abs(mn)
                ELSE 1.0 END AS lo
    FROM stats
),
bw AS (SELECT measure, n, mn, mx, 0.9 * lo * pow(n, -0.2) AS h FROM lo),
grid AS (
    SELECT measure, n, h, i, mn + i * ((mx - mn) / 511) AS x
    FROM bw, (SELECT unnest(generate_series(0, 511)) AS i)
),
dens AS (
    SELECT g.measure, g.i, g.x,
           sum(exp(-(((g.x - v.v) / g.h) * ((g.x - v.v) / g.h)) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
    FROM grid g JOIN vals v ON g.measure = v.measure
    GROUP BY g.measure, g.i, g.x, g.n, g.h
)
SELECT measure, CAST(i AS INTEGER) AS grid_index, x, density,
       density / max(density) OVER (PARTITION BY measure) AS scaled
FROM dens
