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
ex AS (SELECT *, coalesce(value > 10, false) AS exc_1h, coalesce(roll_sum > 8 * roll_cnt AND roll_cnt > 0, false) AS exc_24h FROM en),
per AS (
    SELECT site, exc_1h, exc_24h, 'hour' AS period_kind, CAST(hod AS VARCHAR) AS period, CAST(hod AS INTEGER) AS period_order FROM ex
    UNION ALL
    SELECT site, exc_1h, exc_24h, 'weekday', dow, CAST(list_position(['Sun','Mon','Tue','Wed','Thu','Fri','Sat'], dow) AS INTEGER) FROM ex
    UNION ALL
    SELECT site, exc_1h, exc_24h, 'month', mon, CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], mon) AS INTEGER) FROM ex
)
SELECT site, '1h' AS flag, period_kind, period, period_order, count(*) FILTER (WHERE exc_1h) AS exceedances FROM per GROUP BY ALL
UNION ALL
SELECT site, '24h' AS flag, period_kind, period, period_order, count(*) FILTER (WHERE exc_24h) AS exceedances FROM per GROUP BY ALL
