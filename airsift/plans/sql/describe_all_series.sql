WITH r AS (
    SELECT site, parameter, timezone('UTC', ts) AS ts,
           CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value, seq
    FROM readings
)
SELECT site, parameter, count(value) AS N, count(*) - count(value) AS Missing, round_even((avg(value)) * 1000, 0) / 1000 AS Mean, round_even((stddev_samp(value)) * 1000, 0) / 1000 AS SD,
       round_even((quantile_cont(value, 0.5)) * 1000, 0) / 1000 AS Median, round_even((min(value)) * 1000, 0) / 1000 AS Min, round_even((quantile_cont(value, 0.05)) * 1000, 0) / 1000 AS P05,
       round_even((quantile_cont(value, 0.25)) * 1000, 0) / 1000 AS P25, round_even((quantile_cont(value, 0.75)) * 1000, 0) / 1000 AS P75, round_even((quantile_cont(value, 0.95)) * 1000, 0) / 1000 AS P95,
       round_even((max(value)) * 1000, 0) / 1000 AS Max FROM r GROUP BY site, parameter
