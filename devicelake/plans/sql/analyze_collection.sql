-- Summary documents of every series in the default lookback.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints),
kept AS (SELECT * FROM dp WHERE epoch > 1296025107468),
cont AS (
  SELECT deviceId, organizationId, channelId, datastreamId,
         {'count': count(value), 'avg': avg(num), 'stddev': stddev_samp(num), 'max': max(num), 'min': min(num)} AS stats,
         NULL::STRUCT(name VARCHAR, "count" BIGINT)[] AS accumulators
  FROM kept WHERE datastreamId = 'coverage' GROUP BY ALL),
buckets AS (
  SELECT deviceId, organizationId, channelId, datastreamId, value, count(*) AS n
  FROM kept WHERE datastreamId IS DISTINCT FROM 'coverage' GROUP BY ALL),
disc AS (
  SELECT deviceId, organizationId, channelId, datastreamId,
         NULL::STRUCT("count" BIGINT, "avg" DOUBLE, "stddev" DOUBLE, "max" DOUBLE, "min" DOUBLE) AS stats,
         list({'name': value, 'count': n} ORDER BY value COLLATE "C" ASC NULLS FIRST) AS accumulators
  FROM buckets GROUP BY ALL)
SELECT * FROM cont UNION ALL SELECT * FROM disc
