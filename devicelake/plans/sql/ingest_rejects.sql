-- Rejected lines of selected dump files.
WITH typed AS (
  SELECT path, line, lower(regexp_extract(path, '([^/]*)$', 1)) AS n, regexp_extract(path, '([^/]*)$', 1) AS fname
  FROM dump_lines),
sel AS (
  SELECT *, CASE WHEN contains(n, 'presence') THEN 'presence'
            WHEN contains(n, 'inventory') THEN CASE WHEN contains(n, 'imei') THEN 'imei' WHEN contains(n, 'imsi') THEN 'imsi'
                 WHEN contains(n, 'manufacturer') THEN 'manufacturer' WHEN contains(n, 'icc') THEN 'icc'
                 WHEN contains(n, 'firmware') THEN 'firmware' ELSE 'unknown' END
            WHEN contains(n, 'status') THEN 'coverage'
            WHEN contains(n, 'location') THEN 'location'
            ELSE 'unknown' END AS ftype
  FROM typed WHERE contains(fname, '.csv') AND NOT contains(n, 'gprs_session')),
split AS (
  SELECT *, string_split(line, ';') AS f, CASE WHEN ftype = 'presence' THEN 6 ELSE 5 END AS pidx FROM sel),
tok AS (
  SELECT *, string_split(f[pidx], '|') AS t, CASE WHEN ftype = 'manufacturer' THEN 3 ELSE 2 END AS eidx FROM split),
parsed AS (
  SELECT path, line, ftype, f[1] AS channelId, f[2] AS deviceId, len(f) >= pidx AS has_payload,
         t[1] AS value,
         CASE WHEN regexp_matches(t[eidx], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(t[eidx], E' \t\n\r\f\v') AS BIGINT) END AS epoch
  FROM tok),
judged AS (
  SELECT *, CASE WHEN ftype = 'unknown' THEN 'unknown_file_type'
                 WHEN NOT has_payload THEN 'missing_payload'
                 WHEN epoch IS NULL THEN 'bad_epoch'
                 WHEN ftype = 'coverage' AND NOT coalesce(isfinite(TRY_CAST(regexp_extract(value, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)), false) THEN 'bad_value'
            END AS reason
  FROM parsed)
SELECT path AS file, line, reason FROM judged WHERE reason IS NOT NULL
