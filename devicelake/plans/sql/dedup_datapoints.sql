-- Datapoints without re-ingested copies (smallest _id of each content).
SELECT arg_min(_id, _id COLLATE "C") AS _id, feedId, datastreamId, deviceId, organizationId, channelId, "date", "from", value, note
FROM datapoints GROUP BY feedId, datastreamId, deviceId, organizationId, channelId, "date", "from", value, note
