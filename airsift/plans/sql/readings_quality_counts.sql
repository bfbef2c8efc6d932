WITH per_ts AS (
    SELECT site, parameter, ts,
           count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values
    FROM readings GROUP BY site, parameter, ts
), whole AS (
    SELECT site, parameter, count(*) AS distinct_rows
    FROM (SELECT DISTINCT site, parameter, ts, value, seq, received_at FROM readings) GROUP BY site, parameter
), base AS (
    SELECT site, parameter, count(*) AS rows,
           count(*) FILTER (WHERE value IS NULL) AS null_values,
           count(*) FILTER (WHERE isnan(value)) AS nan_values,
           count(*) FILTER (WHERE isinf(value)) AS infinite_values
    FROM readings GROUP BY site, parameter
)
SELECT b.site, b.parameter, b.rows, b.null_values, b.nan_values, b.infinite_values,
       b.rows - w.distinct_rows AS copies,
       (SELECT count(*) FROM per_ts p WHERE p.site = b.site AND p.parameter = b.parameter AND p.n_values > 1) AS conflicting_ts
FROM base b JOIN whole w ON b.site = w.site AND b.parameter = w.parameter
