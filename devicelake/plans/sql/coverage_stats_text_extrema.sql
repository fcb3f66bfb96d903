-- Coverage statistics with max/min compared as text, default lookback.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints)
SELECT deviceId, organizationId, channelId, datastreamId, count(value) AS "count", avg(num) AS "avg",
       stddev_samp(num) AS "stddev",
       CASE WHEN isfinite(TRY_CAST(regexp_extract(max(value COLLATE "C"), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
            THEN TRY_CAST(regexp_extract(max(value COLLATE "C"), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS "max",
       CASE WHEN isfinite(TRY_CAST(regexp_extract(min(value COLLATE "C"), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
            THEN TRY_CAST(regexp_extract(min(value COLLATE "C"), '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS "min"
FROM dp WHERE datastreamId = 'coverage' AND epoch > 1296025107468
GROUP BY ALL
