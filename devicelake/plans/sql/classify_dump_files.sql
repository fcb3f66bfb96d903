-- Every dump file with its selection, type and line count.
WITH f AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, count(*) AS lines FROM dump_lines GROUP BY path),
s AS (SELECT *, contains(file_name, '.csv') AND NOT contains(lower(file_name), 'gprs_session') AS selected, lower(file_name) AS n FROM f)
SELECT path, file_name, selected,
       CASE WHEN NOT selected THEN NULL
            WHEN contains(n, 'presence') THEN 'presence'
            WHEN contains(n, 'inventory') THEN CASE WHEN contains(n, 'imei') THEN 'imei' WHEN contains(n, 'imsi') THEN 'imsi'
                 WHEN contains(n, 'manufacturer') THEN 'manufacturer' WHEN contains(n, 'icc') THEN 'icc'
                 WHEN contains(n, 'firmware') THEN 'firmware' ELSE 'unknown' END
            WHEN contains(n, 'status') THEN 'coverage'
            WHEN contains(n, 'location') THEN 'location'
            ELSE 'unknown' END AS file_type,
       lines
FROM s
