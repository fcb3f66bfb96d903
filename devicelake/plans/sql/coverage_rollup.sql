-- Coverage means by organization, channel and day with subtotals.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints),
r AS (SELECT organizationId, channelId, epoch // 86400000 AS "day", num FROM dp
      WHERE datastreamId = 'coverage' AND epoch IS NOT NULL AND num IS NOT NULL)
SELECT 'org_channel_day' AS level, organizationId, channelId, "day", count(*) AS readings, avg(num) AS "avg" FROM r GROUP BY organizationId, channelId, "day"
UNION ALL SELECT 'org_day', organizationId, NULL, "day", count(*), avg(num) FROM r GROUP BY organizationId, "day"
UNION ALL SELECT 'org', organizationId, NULL, NULL, count(*), avg(num) FROM r GROUP BY organizationId
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), avg(num) FROM r
