WITH r AS (
    SELECT site, parameter, timezone('UTC', ts) AS ts,
           CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value, seq
    FROM readings
)
SELECT site, parameter, count(*) AS rows, count(value) AS valid, count(*) - count(value) AS missing,
       count(DISTINCT ts) AS distinct_ts, count(*) - count(DISTINCT ts) AS repeated_ts, min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY site, parameter
