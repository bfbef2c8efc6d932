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
per AS (
    SELECT site, value, 'hour' AS period_kind, CAST(hour(ts) AS VARCHAR) AS period, CAST(hour(ts) AS INTEGER) AS period_order FROM sel
    UNION ALL
    SELECT site, value, 'weekday', strftime(ts, '%a'), CAST((CASE strftime(ts, '%a') WHEN 'Sun' THEN 1 WHEN 'Mon' THEN 2 WHEN 'Tue' THEN 3 WHEN 'Wed' THEN 4 WHEN 'Thu' THEN 5 WHEN 'Fri' THEN 6 ELSE 7 END) AS INTEGER) FROM sel
    UNION ALL
    SELECT site, value, 'month', strftime(ts, '%b'), CAST(month(ts) AS INTEGER) FROM sel
    UNION ALL
    SELECT site, value, 'season', CASE WHEN month(ts) IN (3, 4, 5) THEN 'Spring' WHEN month(ts) IN (6, 7, 8) THEN 'Summer'
                WHEN month(ts) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END, CAST(CASE WHEN month(ts) IN (3, 4, 5) THEN 1 WHEN month(ts) IN (6, 7, 8) THEN 2 WHEN month(ts) IN (9, 10, 11) THEN 3 ELSE 4 END AS INTEGER) FROM sel
)
SELECT site AS Sitename, period_kind, period, period_order, count(value) AS N, round_even((avg(value)) * 1000, 0) / 1000 AS Mean, round_even((stddev_samp(value)) * 1000, 0) / 1000 AS SD, round_even((quantile_cont(value, 0.5)) * 1000, 0) / 1000 AS Median,
       round_even((quantile_cont(value, 0.25)) * 1000, 0) / 1000 AS P25, round_even((quantile_cont(value, 0.75)) * 1000, 0) / 1000 AS P75, round_even((min(value)) * 1000, 0) / 1000 AS Min, round_even((max(value)) * 1000, 0) / 1000 AS Max FROM per GROUP BY site, period_kind, period, period_order
