-- Hourly roll-up of numeric coverage per series.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints)
SELECT deviceId, organizationId, channelId, datastreamId, (epoch // 3600000) * 3600000 AS hour_start,
       count(*) AS readings, avg(num) AS "avg", min(num) AS "min", max(num) AS "max"
FROM dp WHERE datastreamId = 'coverage' AND epoch IS NOT NULL AND num IS NOT NULL
GROUP BY ALL
