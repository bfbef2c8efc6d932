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
v AS (SELECT site, CAST(hour(ts) AS INTEGER) AS hour, value FROM sel WHERE value IS NOT NULL),
g AS (SELECT site, hour, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi,
             quantile_cont(value, 0.5) AS median FROM v GROUP BY ALL HAVING count(*) >= 4 AND stddev_samp(value) > 0),
p AS (SELECT g.*, CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 99.0 AS x, s * pow(CAST(n AS DOUBLE), -0.2) AS h
      FROM g, range(100) t(i))
SELECT p.site, p.hour, p.point, p.x,
       sum(exp(-((p.x - v.value) / p.h) * ((p.x - v.value) / p.h) / 2.0)) / (p.n * p.h * sqrt(2 * pi())) AS density,
       p.median
FROM p JOIN v ON p.site = v.site AND p.hour = v.hour
GROUP BY p.site, p.hour, p.point, p.x, p.n, p.h, p.median
