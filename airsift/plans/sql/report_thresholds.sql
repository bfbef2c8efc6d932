WITH r AS (
    SELECT site, parameter, timezone('UTC', ts) AS ts,
           CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value, seq
    FROM readings
),
ext AS (SELECT CAST(min(ts) AS DATE) AS d1, CAST(max(ts) AS DATE) AS d2 FROM r),
s AS (SELECT string_agg(site, ';' ORDER BY site) AS sites FROM (SELECT DISTINCT site FROM readings))
SELECT p.Period, p.Threshold, 'PM2.5' AS Parameter, s.sites AS Sites,
       strftime(ext.d1, '%Y-%m-%d') || ' 00:00:00+00:00' AS "From", strftime(ext.d2, '%Y-%m-%d') || ' 23:59:00+00:00' AS "To"
FROM (VALUES ('1-hr', 10.0), ('24-hr', 8.0)) p(Period, Threshold), s, ext
