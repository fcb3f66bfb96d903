-- Devices seen on two or more channels.
SELECT deviceId, count(DISTINCT channelId) AS channel_count,
       list(DISTINCT channelId ORDER BY channelId COLLATE "C") FILTER (WHERE channelId IS NOT NULL) AS channels,
       count(*) AS points
FROM datapoints WHERE deviceId IS NOT NULL GROUP BY deviceId HAVING count(DISTINCT channelId) >= 2
