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
v AS (SELECT site, CAST(hour(ts) AS INTEGER) AS hour, ts, seq, value FROM sel WHERE value IS NOT NULL),
q AS (SELECT site, hour, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY ALL),
w AS (SELECT q.site, q.hour,
             least(q.q1, min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1))) AS wlo,
             greatest(q.q3, max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whi
      FROM q JOIN v ON q.site = v.site AND q.hour = v.hour GROUP BY q.site, q.hour, q.q1, q.q3)
SELECT v.site, v.hour, v.ts, v.seq, v.value FROM v JOIN w ON v.site = w.site AND v.hour = w.hour
WHERE v.value < w.wlo OR v.value > w.whi
