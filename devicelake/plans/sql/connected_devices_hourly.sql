-- Devices connected at the same time: peak, its first millisecond and mean per clock hour of the fleet's span.
WITH readings AS (
    SELECT deviceId, "date".epoch AS ms, _id, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS state
    FROM datapoints WHERE datastreamId = 'presence' AND deviceId IS NOT NULL AND "date".epoch IS NOT NULL
), held AS (
    SELECT deviceId, ms, arg_max(state, _id) = 'on' AS is_on FROM readings WHERE state IN ('on', 'off') GROUP BY ALL
), spells AS (
    SELECT ms AS a, lead(ms) OVER (PARTITION BY deviceId ORDER BY ms) AS b, is_on FROM held
), hours AS (
    SELECT unnest(range(1296025107433 // 3600000, 1296869399628 // 3600000 + 1)) * 3600000 AS hour_start
), changes AS (
    SELECT a AS ms, 1 AS change FROM spells WHERE is_on
    UNION ALL SELECT b, -1 FROM spells WHERE is_on AND b IS NOT NULL
    UNION ALL SELECT hour_start, 0 FROM hours
), counts AS (
    SELECT ms, sum(sum(change)) OVER (ORDER BY ms) AS connected, lead(ms) OVER (ORDER BY ms) AS next_ms FROM changes GROUP BY ms
)
SELECT hour_start, max(connected)::BIGINT AS peak, min_by(ms, (-connected, ms)) AS peak_ms,
       sum(connected * (least(coalesce(next_ms, hour_start + 3600000), hour_start + 3600000) - ms))::DOUBLE / 3600000 AS "avg"
FROM hours JOIN counts ON ms >= hour_start AND ms < hour_start + 3600000
GROUP BY hour_start
