-- Distinct values and the most frequent value per discrete series.
WITH v AS (SELECT deviceId, organizationId, channelId, datastreamId, value, count(*) AS n FROM datapoints
           WHERE datastreamId IS DISTINCT FROM 'coverage' GROUP BY ALL)
SELECT deviceId, organizationId, channelId, datastreamId, sum(n)::BIGINT AS points, count(value) AS distinct_values,
       arg_min(value, (-n, value COLLATE "C")) FILTER (WHERE value IS NOT NULL) AS top_value,
       max(n) FILTER (WHERE value IS NOT NULL) AS top_count
FROM v GROUP BY ALL
