-- Silences of more than an hour in each device's coverage reporting.
WITH e AS (SELECT DISTINCT deviceId, "date".epoch AS epoch FROM datapoints
           WHERE datastreamId = 'coverage' AND deviceId IS NOT NULL AND "date".epoch IS NOT NULL),
p AS (SELECT deviceId, lag(epoch) OVER (PARTITION BY deviceId ORDER BY epoch) AS gap_start, epoch AS gap_end FROM e)
SELECT deviceId, gap_start, gap_end, gap_end - gap_start AS gap_length_ms FROM p
WHERE gap_start IS NOT NULL AND gap_end - gap_start > 3600000
