-- Fresh coverage counts and means beside the stored ones.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints),
f AS (SELECT deviceId, datastreamId, organizationId, channelId, count(*) AS count_fresh, avg(num) AS avg_fresh
      FROM dp WHERE datastreamId = 'coverage' AND epoch > 1296025107432 GROUP BY ALL)
SELECT s._id, s."count" AS count_stored, f.count_fresh, s."avg" AS avg_stored, f.avg_fresh, f.avg_fresh - s."avg" AS avg_delta
FROM f JOIN summary_docs s ON f.deviceId IS NOT DISTINCT FROM s._id.deviceId AND f.datastreamId IS NOT DISTINCT FROM s._id.datastreamId
  AND f.organizationId IS NOT DISTINCT FROM s._id.organizationId AND f.channelId IS NOT DISTINCT FROM s._id.channelId
