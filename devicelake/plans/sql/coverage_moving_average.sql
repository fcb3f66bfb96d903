-- Trailing one-hour moving average of every numeric coverage reading.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints),
r AS (SELECT * FROM dp WHERE datastreamId = 'coverage' AND epoch IS NOT NULL AND num IS NOT NULL)
SELECT _id, epoch AS date_epoch, num AS reading,
       avg(num) OVER w AS moving_avg, count(num) OVER w AS window_readings
FROM r
WINDOW w AS (PARTITION BY deviceId, organizationId, channelId, datastreamId ORDER BY epoch
             RANGE BETWEEN 3600000 PRECEDING AND CURRENT ROW)
