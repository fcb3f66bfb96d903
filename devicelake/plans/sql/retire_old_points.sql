-- Points that move to an archive after 24 hours, and those that stay, per stream and day.
SELECT datastreamId, CAST(floor("date".epoch / 86400000) AS BIGINT) AS day,
       count(*) FILTER ("date".epoch <= 1296869399628 - 86400000) AS moved,
       count(*) FILTER ("date".epoch IS NULL OR "date".epoch > 1296869399628 - 86400000) AS kept
FROM datapoints GROUP BY ALL
