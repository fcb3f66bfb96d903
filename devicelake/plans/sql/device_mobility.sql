-- Distinct locations per device and day.
SELECT deviceId, "date".epoch // 86400000 AS "day", count(*) AS points, count(DISTINCT value) AS distinct_locations
FROM datapoints WHERE datastreamId = 'location' AND deviceId IS NOT NULL AND "date".epoch IS NOT NULL GROUP BY ALL
