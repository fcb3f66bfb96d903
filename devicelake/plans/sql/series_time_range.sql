-- First and last reading time of every series.
SELECT deviceId, organizationId, channelId, datastreamId, min("date".epoch) AS first_epoch, max("date".epoch) AS last_epoch,
       count(*) AS points, count(DISTINCT "date".epoch) AS distinct_epochs
FROM datapoints GROUP BY ALL
