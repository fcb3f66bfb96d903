-- Validity violations of every datapoint.
WITH dp AS (SELECT *, "date".epoch AS epoch, CASE WHEN isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
              THEN TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS num FROM datapoints),
r AS (
  SELECT _id, 'null_device' AS reason FROM dp WHERE deviceId IS NULL OR deviceId = ''
  UNION ALL SELECT _id, 'null_stream' FROM dp WHERE datastreamId IS NULL OR datastreamId = ''
  UNION ALL SELECT _id, 'null_epoch' FROM dp WHERE "date" IS NULL OR epoch IS NULL
  UNION ALL SELECT _id, 'out_of_span' FROM dp WHERE epoch < 1296025107433 OR epoch > 1296869399628
  UNION ALL SELECT _id, 'null_value' FROM dp WHERE value IS NULL
  UNION ALL SELECT _id, 'non_numeric_coverage' FROM dp WHERE datastreamId = 'coverage' AND value IS NOT NULL AND num IS NULL)
SELECT * FROM r
