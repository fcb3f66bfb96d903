-- Points stored more than an hour after their reading time.
WITH t AS (
  SELECT _id, deviceId, datastreamId, "date".epoch AS date_epoch,
         CASE WHEN regexp_matches(_id, '^[0-9a-fA-F]{8}') THEN ('0x' || substr(_id, 1, 8))::BIGINT * 1000 END AS inserted_ms
  FROM datapoints)
SELECT *, inserted_ms - date_epoch AS lag_ms FROM t
WHERE inserted_ms IS NOT NULL AND date_epoch IS NOT NULL AND inserted_ms - date_epoch > 3600000
