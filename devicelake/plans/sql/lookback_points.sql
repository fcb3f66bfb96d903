-- Working view of the points read after floor(1296869399628 - 234.5256 h) = 1296025107468.
SELECT organizationId, channelId, datastreamId, deviceId, "date".epoch AS date_epoch, value
FROM datapoints WHERE "date".epoch > 1296025107468
