-- Coverage series whose value, row and numeric counts disagree.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints)
SELECT * FROM (
  SELECT deviceId, organizationId, channelId, datastreamId, count(value) AS count_values, count(*) AS count_rows,
         count(num) AS "numeric", avg(num) AS "avg"
  FROM dp WHERE datastreamId = 'coverage' AND epoch > 1296025107432 GROUP BY ALL)
WHERE NOT (count_values = count_rows AND count_rows = "numeric")
