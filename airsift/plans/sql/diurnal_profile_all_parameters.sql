WITH r AS (
    SELECT site, parameter, timezone('UTC', ts) AS ts,
           CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value, seq
    FROM readings
),
st AS (SELECT site, parameter, CAST(hour(ts) AS INTEGER) AS hour, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75 FROM r GROUP BY ALL),
g AS (SELECT DISTINCT site, parameter FROM r),
grid AS (SELECT site, parameter, CAST(h AS INTEGER) AS hour FROM g, range(24) t(h))
SELECT grid.site, grid.parameter, grid.hour, coalesce(n, 0) AS n, mean, sd, p25, p75,
       CASE WHEN p25 > 0 THEN p25 END AS band_p25, CASE WHEN p75 > 0 THEN p75 END AS band_p75
FROM grid LEFT JOIN st USING (site, parameter, hour)
