WITH r AS (
    SELECT site, parameter, timezone('UTC', ts) AS ts,
           CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value, seq
    FROM readings
),
ext AS (SELECT CAST(min(ts) AS DATE) AS d1, CAST(max(ts) AS DATE) AS d2 FROM r),
sel AS (
    SELECT r.*, l.limit_1h, l.limit_24h FROM r, ext, parameter_limits l
    WHERE r.parameter = l.parameter AND r.ts >= ext.d1 AND r.ts <= ext.d2 + INTERVAL '23 hours 59 minutes'
), en AS (
    SELECT *, avg(value) OVER w AS roll24, sum(CAST(value AS DECIMAL(30, 10))) OVER w AS roll_sum, count(value) OVER w AS roll_cnt FROM sel
    WINDOW w AS (PARTITION BY parameter, site ORDER BY ts, seq ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT parameter, site, limit_1h, limit_24h,
       count(value) AS valid_1h, count(*) FILTER (WHERE value > limit_1h) AS exceed_1h,
       round_even((100.0 * count(*) FILTER (WHERE value > limit_1h) / greatest(count(value), 1)) * 100, 0) / 100 AS pct_1h,
       count(roll24) AS valid_24h, count(*) FILTER (WHERE roll_cnt > 0 AND roll_sum > limit_24h * roll_cnt) AS exceed_24h,
       round_even((100.0 * count(*) FILTER (WHERE roll_cnt > 0 AND roll_sum > limit_24h * roll_cnt) / greatest(count(roll24), 1)) * 100, 0) / 100 AS pct_24h
FROM en GROUP BY parameter, site, limit_1h, limit_24h
