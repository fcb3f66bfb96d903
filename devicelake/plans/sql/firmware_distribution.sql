-- Devices per firmware version by their latest firmware reading.
WITH l AS (SELECT deviceId, arg_max_null(value, ("date".epoch, _id COLLATE "C")) AS firmware FROM datapoints
           WHERE datastreamId = 'firmware' AND deviceId IS NOT NULL AND "date".epoch IS NOT NULL GROUP BY deviceId)
SELECT firmware, count(*) AS devices, count(*) / (SELECT count(*) FROM l) AS share FROM l GROUP BY firmware
