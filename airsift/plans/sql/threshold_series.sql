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
en AS (
    SELECT site, parameter, ts, seq, value,
           avg(value) OVER (PARTITION BY site ORDER BY ts, seq ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS roll24,
           sum(CAST(value AS DECIMAL(30, 10))) OVER (PARTITION BY site ORDER BY ts, seq ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS roll_sum,
           count(value) OVER (PARTITION BY site ORDER BY ts, seq ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS roll_cnt,
           hour(ts) AS hod, strftime(ts, '%a') AS dow, strftime(ts, '%b') AS mon,
           CASE WHEN month(ts) IN (3, 4, 5) THEN 'Spring' WHEN month(ts) IN (6, 7, 8) THEN 'Summer'
                WHEN month(ts) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season
    FROM sel
),
k AS (
    SELECT '1h' AS kind, site, ts, seq, value AS y, 10.0 AS "limit" FROM en
    UNION ALL
    SELECT '24h' AS kind, site, ts, seq, roll24 AS y, 8.0 AS "limit" FROM en
), tops AS (SELECT kind, max(y) * 1.05 AS top FROM k GROUP BY kind)
SELECT k.kind, site, ts, seq, y, "limit",
       CASE WHEN top > "limit" THEN "limit" END AS band_lo, CASE WHEN top > "limit" THEN top END AS band_hi
FROM k JOIN tops USING (kind)
