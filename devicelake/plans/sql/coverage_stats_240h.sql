-- Coverage statistics per series over the 240 hours before 1296869399628 (threshold 1296005399628).
WITH kept AS (
  SELECT deviceId, organizationId, channelId, datastreamId, value,
         CASE WHEN regexp_matches(value, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(trim(value, E' \t\n\r\f\v') AS DOUBLE) END AS num
  FROM datapoints
  WHERE datastreamId = 'coverage' AND "date".epoch > 1296005399628
)
SELECT deviceId, organizationId, channelId, datastreamId,
       count(value) AS "count",
       avg(CASE WHEN isfinite(num) THEN num END) AS "avg",
       stddev_samp(CASE WHEN isfinite(num) THEN num END) AS "stddev",
       max(CASE WHEN isfinite(num) THEN num END) AS "max",
       min(CASE WHEN isfinite(num) THEN num END) AS "min"
FROM kept
GROUP BY ALL
