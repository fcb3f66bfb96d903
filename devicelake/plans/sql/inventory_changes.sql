-- Identity readings that differ from the device's previous reading of the stream.
WITH r AS (SELECT _id, deviceId, datastreamId, "date".epoch AS epoch, value,
                  lag(value) OVER w AS prev, row_number() OVER w AS rn
           FROM datapoints
           WHERE deviceId IS NOT NULL AND "date".epoch IS NOT NULL AND datastreamId IN ('imei', 'imsi', 'icc')
           WINDOW w AS (PARTITION BY deviceId, datastreamId ORDER BY "date".epoch, _id COLLATE "C"))
SELECT _id, deviceId, datastreamId, epoch AS date_epoch, prev AS previous_value, value
FROM r WHERE rn > 1 AND value IS DISTINCT FROM prev
