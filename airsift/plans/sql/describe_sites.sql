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
)
SELECT site AS Sitename, count(value) AS N, count(*) - count(value) AS Missing, round_even((avg(value)) * 1000, 0) / 1000 AS Mean, round_even((stddev_samp(value)) * 1000, 0) / 1000 AS SD,
       round_even((quantile_cont(value, 0.5)) * 1000, 0) / 1000 AS Median, round_even((min(value)) * 1000, 0) / 1000 AS Min, round_even((quantile_cont(value, 0.05)) * 1000, 0) / 1000 AS P05,
       round_even((quantile_cont(value, 0.25)) * 1000, 0) / 1000 AS P25, round_even((quantile_cont(value, 0.75)) * 1000, 0) / 1000 AS P75, round_even((quantile_cont(value, 0.95)) * 1000, 0) / 1000 AS P95,
       round_even((max(value)) * 1000, 0) / 1000 AS Max FROM sel GROUP BY site
