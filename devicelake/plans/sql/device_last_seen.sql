-- Last reading time, points and streams per device, with a staleness flag.
SELECT deviceId, max("date".epoch) AS last_epoch, count(*) AS points, count(DISTINCT datastreamId) AS streams,
       max("date".epoch) IS NULL OR max("date".epoch) < 1296869399628 - 24 * 3600000 AS stale
FROM datapoints WHERE deviceId IS NOT NULL GROUP BY deviceId
