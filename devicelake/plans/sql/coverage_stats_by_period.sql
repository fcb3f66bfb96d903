-- Coverage statistics per series for the preset periods.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints),
periods(period, threshold) AS (VALUES ('all', 1296025107432), ('24h', 1296782999628), ('1h', 1296865799628), ('15m', 1296868499628))
SELECT p.period, deviceId, organizationId, channelId, datastreamId, count(value) AS "count", avg(num) AS "avg",
       stddev_samp(num) AS "stddev", max(num) AS "max", min(num) AS "min"
FROM dp JOIN periods p ON dp.epoch > p.threshold
WHERE datastreamId = 'coverage'
GROUP BY ALL
