WITH r AS (
    SELECT site, parameter, timezone('UTC', ts) AS ts,
           CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value, seq
    FROM readings
)
SELECT site, parameter, ts, seq, value,
       avg(value) OVER w AS roll24, CAST(count(value) OVER w AS INTEGER) AS valid_in_window
FROM r WINDOW w AS (PARTITION BY site, parameter ORDER BY ts, seq ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
