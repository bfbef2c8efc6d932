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
g AS (SELECT site, season, count(*) AS total, quantile_cont(ws, 0.99) AS p99 FROM wp GROUP BY ALL HAVING count(*) >= 10 AND quantile_cont(ws, 0.99) > 0),
b AS (
    SELECT g.site, g.season,
           CASE WHEN wd >= 0 AND wd <= 360 THEN greatest(CAST(ceil(wd / 22.5) AS INTEGER) - 1, 0) END AS dir_bin,
           CASE WHEN ws >= 0 AND ws <= p99 THEN
                CAST(ws > 1 * p99 / 5.0 AS INTEGER) + CAST(ws > 2 * p99 / 5.0 AS INTEGER) + CAST(ws > 3 * p99 / 5.0 AS INTEGER) + CAST(ws > 4 * p99 / 5.0 AS INTEGER)
           END AS spd_bin
    FROM wp p JOIN g ON p.site = g.site AND p.season = g.season
),
c AS (SELECT site, season, dir_bin, spd_bin, count(*) AS n FROM b WHERE dir_bin IS NOT NULL AND spd_bin IS NOT NULL GROUP BY ALL),
grid AS (SELECT g.*, CAST(i AS INTEGER) AS dir_bin, CAST(j AS INTEGER) AS spd_bin FROM g, range(16) a(i), range(5) b(j)),
full_grid AS (
    SELECT grid.*, coalesce(c.n, 0) AS n FROM grid LEFT JOIN c USING (site, season, dir_bin, spd_bin)
)
SELECT site, season, dir_bin, spd_bin, dir_bin * 22.5 + 11.25 AS dir_mid, spd_bin * p99 / 5.0 AS spd_lo,
       CASE WHEN spd_bin = 4 THEN p99 ELSE (spd_bin + 1) * p99 / 5.0 END AS spd_hi, n, total, 100.0 * n / total AS pct,
       coalesce(sum(100.0 * n / total) OVER (PARTITION BY site, season, dir_bin ORDER BY spd_bin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS pct_below
FROM full_grid
