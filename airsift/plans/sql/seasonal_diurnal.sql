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
s AS (SELECT site, value, ts, CASE WHEN month(ts) IN (3, 4, 5) THEN 'Spring' WHEN month(ts) IN (6, 7, 8) THEN 'Summer'
                WHEN month(ts) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season FROM sel),
st AS (SELECT season, site, CAST(hour(ts) AS INTEGER) AS hour, avg(value) AS mean, stddev_samp(value) AS sd FROM s GROUP BY ALL),
g AS (SELECT season, site FROM s GROUP BY ALL HAVING count(value) > 0),
grid AS (SELECT season, site, CAST(h AS INTEGER) AS hour FROM g, range(24) t(h))
SELECT grid.season, grid.site, grid.hour, mean, sd, mean - sd AS lo, mean + sd AS hi
FROM grid LEFT JOIN st USING (season, site, hour)
