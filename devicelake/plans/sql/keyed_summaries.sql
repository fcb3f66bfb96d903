-- Keyed documents of the seven listed streams read after 1296025107432.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints),
kept AS (SELECT * FROM dp WHERE epoch > 1296025107432
         AND datastreamId IN ('coverage', 'manufacturer', 'presence', 'imei', 'location', 'imsi', 'icc')),
cont AS (
  SELECT {'deviceId': deviceId, 'datastreamId': datastreamId, 'organizationId': organizationId, 'channelId': channelId} AS _id,
         count(*) AS "count", avg(num) AS "avg", max(num) AS "max", min(num) AS "min",
         NULL::STRUCT(name VARCHAR, "count" BIGINT)[] AS accumulators
  FROM kept WHERE datastreamId = 'coverage' GROUP BY deviceId, datastreamId, organizationId, channelId),
buckets AS (SELECT deviceId, datastreamId, organizationId, channelId, value, count(*) AS n
            FROM kept WHERE datastreamId <> 'coverage' GROUP BY ALL),
disc AS (
  SELECT {'deviceId': deviceId, 'datastreamId': datastreamId, 'organizationId': organizationId, 'channelId': channelId} AS _id,
         NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
         list({'name': value, 'count': n} ORDER BY value COLLATE "C" ASC NULLS FIRST)
  FROM buckets GROUP BY deviceId, datastreamId, organizationId, channelId)
SELECT * FROM cont UNION ALL SELECT * FROM disc
