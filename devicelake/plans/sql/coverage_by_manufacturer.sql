-- Devices, readings and mean coverage by latest manufacturer.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints),
m AS (SELECT deviceId, arg_max_null(value, (epoch, _id COLLATE "C")) AS manufacturer FROM dp
      WHERE datastreamId = 'manufacturer' AND deviceId IS NOT NULL AND epoch IS NOT NULL GROUP BY deviceId),
r AS (SELECT deviceId, num FROM dp WHERE datastreamId = 'coverage' AND deviceId IS NOT NULL AND num IS NOT NULL)
SELECT m.manufacturer, count(DISTINCT r.deviceId) AS devices, count(*) AS readings, avg(r.num) AS "avg"
FROM r LEFT JOIN m ON r.deviceId = m.deviceId GROUP BY m.manufacturer
