-- Coverage working-view rows read after 1296025107432.
SELECT organizationId, channelId, datastreamId, deviceId, "date".epoch AS date_epoch, value
FROM datapoints WHERE "date".epoch > 1296025107432 AND datastreamId = 'coverage'
