-- Latest identity readings of every device.
WITH r AS (SELECT deviceId, datastreamId, "date".epoch AS epoch, _id, value FROM datapoints
           WHERE deviceId IS NOT NULL AND "date".epoch IS NOT NULL
             AND datastreamId IN ('imei', 'imsi', 'icc', 'manufacturer', 'firmware')),
l AS (SELECT deviceId, datastreamId, arg_max_null(value, (epoch, _id COLLATE "C")) AS v FROM r GROUP BY ALL)
SELECT d.deviceId,
       (SELECT v FROM l WHERE l.deviceId = d.deviceId AND datastreamId = 'imei') AS imei,
       (SELECT v FROM l WHERE l.deviceId = d.deviceId AND datastreamId = 'imsi') AS imsi,
       (SELECT v FROM l WHERE l.deviceId = d.deviceId AND datastreamId = 'icc') AS icc,
       (SELECT v FROM l WHERE l.deviceId = d.deviceId AND datastreamId = 'manufacturer') AS manufacturer,
       (SELECT v FROM l WHERE l.deviceId = d.deviceId AND datastreamId = 'firmware') AS firmware,
       d.last_epoch
FROM (SELECT deviceId, max(epoch) AS last_epoch FROM r GROUP BY deviceId) d
