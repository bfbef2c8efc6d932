SELECT 'parameter' AS kind, name, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position
FROM (SELECT DISTINCT parameter AS name FROM readings)
UNION ALL
SELECT 'site' AS kind, name, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position
FROM (SELECT DISTINCT site AS name FROM readings)
