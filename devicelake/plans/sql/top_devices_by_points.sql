-- The ten devices with most points and their share of all rows.
WITH c AS (SELECT deviceId, count(*) AS points FROM datapoints WHERE deviceId IS NOT NULL GROUP BY deviceId)
SELECT CAST(row_number() OVER (ORDER BY points DESC, deviceId COLLATE "C") AS INTEGER) AS "rank", deviceId, points,
       points / (SELECT count(*) FROM datapoints) AS share
FROM c ORDER BY points DESC, deviceId COLLATE "C" LIMIT 10
