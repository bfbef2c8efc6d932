WITH r AS (
    SELECT site, parameter, timezone('UTC', ts) AS ts,
           CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value, seq
    FROM readings
),
ext AS (SELECT CAST(min(ts) AS DATE) AS d1, CAST(max(ts) AS DATE) AS d2 FROM r),
sel AS (
    SELECT r.site, r.parameter, r.ts, r.value, r.seq FROM r, ext
    WHERE r.parameter = 'PM2.5' AND r.ts >= ext.d1 AND r.ts <= ext.d2 + INTERVAL '23 hours 59 minutes'
),
st AS (SELECT site, CAST(hour(ts) AS INTEGER) AS hour, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75 FROM sel GROUP BY ALL),
g AS (SELECT DISTINCT site FROM sel),
grid AS (SELECT site, CAST(h AS INTEGER) AS hour FROM g, range(24) t(h))
SELECT grid.site, grid.hour, coalesce(n, 0) AS n, mean, sd, p25, p75,
       CASE WHEN p25 > 0 THEN p25 END AS band_p25, CASE WHEN p75 > 0 THEN p75 END AS band_p75
FROM grid LEFT JOIN st USING (site, hour)
