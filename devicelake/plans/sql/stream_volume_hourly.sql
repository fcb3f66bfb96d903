-- Points and distinct devices per stream and clock hour.
SELECT datastreamId, ("date".epoch // 3600000) * 3600000 AS hour_start, count(*) AS points, count(DISTINCT deviceId) AS devices
FROM datapoints WHERE "date".epoch IS NOT NULL GROUP BY ALL
