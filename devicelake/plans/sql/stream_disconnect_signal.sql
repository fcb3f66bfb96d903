-- Each disconnect with the device's coverage readings in the fifteen minutes up to it.
WITH timely AS (
    SELECT *, "date".epoch AS epoch, ('0x' || _id[1:8])::BIGINT * 1000 - "date".epoch AS lag_ms FROM datapoints
    WHERE deviceId IS NOT NULL AND regexp_matches(_id, '^[0-9a-fA-F]{8}')
), states AS (
    SELECT _id, deviceId, epoch, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS state FROM timely
    WHERE datastreamId = 'presence' AND lag_ms > -1000 AND lag_ms <= 86400000
), changes AS (
    SELECT *, lag(state) OVER (PARTITION BY deviceId ORDER BY epoch, _id) AS before FROM states WHERE state IN ('on', 'off')
), signals AS (
    SELECT deviceId, epoch, TRY_CAST(trim(value, E' \t\n\r') AS DOUBLE) AS reading FROM timely
    WHERE datastreamId = 'coverage' AND lag_ms > -1000 AND lag_ms <= 86400000
      AND regexp_matches(value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
)
SELECT c._id, c.deviceId, c.epoch AS off_ms, count(reading) AS readings, min(reading) AS lowest
FROM changes c LEFT JOIN signals s ON s.deviceId = c.deviceId AND s.epoch BETWEEN c.epoch - 900000 AND c.epoch AND isfinite(reading)
WHERE c.state = 'off' AND c.before = 'on'
GROUP BY ALL
