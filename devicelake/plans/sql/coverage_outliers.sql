-- Coverage readings more than three sample deviations from their series mean.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints),
r AS (SELECT * FROM dp WHERE datastreamId = 'coverage' AND num IS NOT NULL),
s AS (SELECT deviceId, organizationId, channelId, datastreamId, count(*) AS n, avg(num) AS m, stddev_samp(num) AS sd
      FROM r GROUP BY ALL)
SELECT r._id, r.deviceId, r.organizationId, r.channelId, r.epoch AS date_epoch, r.num AS reading, (r.num - s.m) / s.sd AS zscore
FROM r JOIN s ON r.deviceId IS NOT DISTINCT FROM s.deviceId AND r.organizationId IS NOT DISTINCT FROM s.organizationId
  AND r.channelId IS NOT DISTINCT FROM s.channelId AND r.datastreamId IS NOT DISTINCT FROM s.datastreamId
WHERE s.n >= 2 AND s.sd > 0 AND abs(r.num - s.m) > 3 * s.sd
