-- Points per catalog stream per device, plus other streams.
SELECT deviceId,
  count(*) FILTER (WHERE datastreamId = 'coverage') AS coverage,
  count(*) FILTER (WHERE datastreamId = 'presence') AS presence,
  count(*) FILTER (WHERE datastreamId = 'location') AS location,
  count(*) FILTER (WHERE datastreamId = 'imei') AS imei,
  count(*) FILTER (WHERE datastreamId = 'imsi') AS imsi,
  count(*) FILTER (WHERE datastreamId = 'icc') AS icc,
  count(*) FILTER (WHERE datastreamId = 'manufacturer') AS manufacturer,
  count(*) FILTER (WHERE datastreamId = 'firmware') AS firmware,
  count(*) FILTER (WHERE datastreamId IS NULL OR datastreamId NOT IN (SELECT datastreamId FROM stream_catalog)) AS other
FROM datapoints WHERE deviceId IS NOT NULL GROUP BY deviceId
