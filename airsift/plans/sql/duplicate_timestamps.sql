WITH r AS (
    SELECT site, parameter, timezone('UTC', ts) AS ts,
           CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value, seq
    FROM readings
)
SELECT site, parameter, ts, count(*) AS rows,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(seq) AS first_seq, max(seq) AS last_seq,
       list_sort(list_distinct(list(value))) AS values
FROM r GROUP BY site, parameter, ts HAVING count(*) >= 2
