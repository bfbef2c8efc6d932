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
)
SELECT site, ts, ws, wd, season FROM wp
