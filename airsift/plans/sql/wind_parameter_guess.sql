WITH names AS (SELECT DISTINCT parameter AS p FROM readings),
guess AS (
    SELECT coalesce(min(p) FILTER (WHERE regexp_matches(p, '(?i)(wind.?speed|wspeed|^ws$)')), min(p)) AS speed,
           coalesce(min(p) FILTER (WHERE regexp_matches(p, '(?i)(wind.?dir|wdir|^wd$|direction)')),
                    (SELECT min(p) FROM names WHERE p > (SELECT min(p) FROM names)), min(p)) AS direction
    FROM names
)
SELECT speed, direction FROM guess
