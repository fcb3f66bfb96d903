-- Identity values reported by two or more devices.
SELECT datastreamId, value, count(DISTINCT deviceId) AS device_count,
       list(DISTINCT deviceId ORDER BY deviceId COLLATE "C") AS devices, count(*) AS points
FROM datapoints
WHERE datastreamId IN ('imei', 'imsi', 'icc') AND value IS NOT NULL AND value <> '' AND deviceId IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT deviceId) >= 2
