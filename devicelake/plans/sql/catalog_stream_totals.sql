-- Volume per stream with its catalog kind.
WITH s AS (
  SELECT datastreamId, count(*) AS points,
         count(DISTINCT (deviceId, organizationId, channelId)) AS series,
         count(DISTINCT deviceId) AS devices
  FROM datapoints GROUP BY datastreamId)
SELECT coalesce(s.datastreamId, c.datastreamId) AS datastreamId, c.kind,
       coalesce(s.points, 0) AS points, coalesce(s.series, 0) AS series, coalesce(s.devices, 0) AS devices
FROM s FULL OUTER JOIN stream_catalog c ON s.datastreamId = c.datastreamId
