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
q AS (SELECT site, hour, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY ALL),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.site, f.hour, f.n, f.q1, f.median, f.q3, f.iqr,
       least(f.q1, min(v.value) FILTER (WHERE v.value >= f.lo)) AS whisker_lo,
       greatest(f.q3, max(v.value) FILTER (WHERE v.value <= f.hi)) AS whisker_hi,
       count(*) FILTER (WHERE v.value < least(f.q1, (SELECT min(x.value) FROM v x WHERE x.site = f.site AND x.hour = f.hour AND x.value >= f.lo))
                           OR v.value > greatest(f.q3, (SELECT max(x.value) FROM v x WHERE x.site = f.site AND x.hour = f.hour AND x.value <= f.hi))) AS n_outliers
FROM f JOIN v ON f.site = v.site AND f.hour = v.hour
GROUP BY f.site, f.hour, f.n, f.q1, f.median, f.q3, f.iqr, f.lo, f.hi
