-- Exact median and 90th percentile of numeric coverage per series.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints)
SELECT deviceId, organizationId, channelId, datastreamId, count(*) AS readings,
       quantile_cont(num, 0.5) AS p50, quantile_cont(num, 0.9) AS p90
FROM dp WHERE datastreamId = 'coverage' AND num IS NOT NULL GROUP BY ALL
