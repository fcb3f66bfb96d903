-- Rows that belong to the two devices in each store.
WITH devices AS (SELECT unnest(['gw-central-01', 'trk-00000001']) AS deviceId), owned AS (
    SELECT 'datapoints' AS source, deviceId FROM datapoints
    UNION ALL SELECT 'summary_docs', _id.deviceId FROM summary_docs
    UNION ALL SELECT 'dump_lines', trim(split_part(line, ';', 2)) FROM dump_lines
    UNION ALL SELECT 'archive_lines', json_extract_string(line, '$.deviceId') FROM archive_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    UNION ALL SELECT 'archive_lines', deviceId FROM archive_lines, devices WHERE NOT json_valid(line) AND contains(line, '"' || deviceId || '"')
)
SELECT source, deviceId, count(owned.deviceId) AS erased
FROM (SELECT unnest(['datapoints', 'archive_lines', 'dump_lines', 'summary_docs']) AS source) CROSS JOIN devices LEFT JOIN owned USING (source, deviceId)
GROUP BY ALL
