-- Occurrences of each value per discrete series in the default lookback.
SELECT deviceId, organizationId, channelId, datastreamId, value, count(*) AS "count"
FROM datapoints
WHERE "date".epoch > 1296025107468 AND datastreamId IS DISTINCT FROM 'coverage'
GROUP BY ALL
