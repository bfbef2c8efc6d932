WITH r AS (
    SELECT site, parameter, timezone('UTC', ts) AS ts,
           CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value, seq
    FROM readings
),
ext AS (SELECT CAST(min(ts) AS DATE) AS d1, CAST(max(ts) AS DATE) AS d2 FROM r),
names AS (SELECT DISTINCT parameter AS p FROM readings),
guess AS (
    SELECT coalesce(min(p) FILTER (WHERE regexp_matches(p, '(?i)(wind.?speed|wspeed|^ws$)')), min(p)) AS speed,
           coalesce(min(p) FILTER (WHERE regexp_matches(p, '(?i)(wind.?dir|wdir|^wd$|direction)')),
                    (SELECT min(p) FROM names WHERE p > (SELECT min(p) FROM names)), min(p)) AS direction
    FROM names
),
pairs AS (
    SELECT s.site, s.ts, s.value AS ws, d.value AS wd FROM r s, r d, guess
    WHERE s.parameter = guess.speed AND d.parameter = guess.direction AND s.site = d.site AND s.ts = d.ts
),
wp AS (
    SELECT pairs.site, pairs.ts, ws, wd, CASE WHEN month(pairs.ts) IN (3, 4, 5) THEN 'Spring' WHEN month(pairs.ts) IN (6, 7, 8) THEN 'Summer'
                WHEN month(pairs.ts) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season FROM pairs, ext
    WHERE ws IS NOT NULL AND wd IS NOT NULL AND pairs.ts >= ext.d1 AND pairs.ts <= ext.d2 + INTERVAL '23 hours 59 minutes'
),
tp AS (
    SELECT wp.site, wp.ts, ws, wd, p.value AS pollutant, season FROM wp JOIN r p
    ON p.parameter = 'PM2.5' AND p.site = wp.site AND p.ts = wp.ts WHERE p.value IS NOT NULL
),
o AS (SELECT site, count(*) AS n, list_sort(list(ws)) AS l, CAST(count(*) - 1 AS DOUBLE) * CAST(0.99 AS DOUBLE) AS pos FROM tp GROUP BY site HAVING count(*) >= 30),
q AS (SELECT site, n, l[CAST(floor(pos) AS BIGINT) + 1] AS lo, l[least(CAST(floor(pos) AS BIGINT) + 2, n)] AS hi, pos - floor(pos) AS f FROM o),
g AS (SELECT site, n AS n_triples, CASE WHEN f = 0 THEN lo ELSE lo + (hi - lo) * f END AS m FROM q WHERE CASE WHEN f = 0 THEN lo ELSE lo + (hi - lo) * f END > 0),
cells AS (
    SELECT tp.site, ws, pollutant,
           CAST(least(greatest(floor((ws * cos(wd * (pi() / 180.0)) + m) / (2.0 * m / 100.0)), 0), 99) AS INTEGER) AS r,
           CAST(least(greatest(floor((ws * sin(wd * (pi() / 180.0)) + m) / (2.0 * m / 100.0)), 0), 99) AS INTEGER) AS c
    FROM tp JOIN g USING (site)
)
SELECT site, r, c, count(*) AS count, avg(pollutant) AS mean, quantile_cont(pollutant, 0.5) AS median, max(pollutant) AS max,
       quantile_cont(pollutant, 0.95) AS p95, sum(pollutant * ws) / (sum(ws) + 1e-9) AS wmean
FROM cells GROUP BY site, r, c
