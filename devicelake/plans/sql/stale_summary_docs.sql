-- Stored summaries whose series has no point after 1296025107432.
SELECT s._id, CASE WHEN s."count" IS NOT NULL THEN 'continuous' ELSE 'discrete' END AS kind
FROM summary_docs s
WHERE NOT EXISTS (SELECT 1 FROM datapoints d WHERE d."date".epoch > 1296025107432
  AND d.deviceId IS NOT DISTINCT FROM s._id.deviceId AND d.datastreamId IS NOT DISTINCT FROM s._id.datastreamId
  AND d.organizationId IS NOT DISTINCT FROM s._id.organizationId AND d.channelId IS NOT DISTINCT FROM s._id.channelId)
