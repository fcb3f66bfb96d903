-- Streams in the default lookback, their kind and points.
SELECT datastreamId, coalesce(datastreamId = 'coverage', false) AS continuous, count(*) AS points
FROM datapoints WHERE "date".epoch > 1296025107468 GROUP BY datastreamId
