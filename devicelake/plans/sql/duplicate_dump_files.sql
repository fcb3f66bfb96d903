-- Dump files whose lines, in any order, are those of a file with a smaller path.
WITH files AS (
    SELECT path, count(*) AS lines, min(modified) AT TIME ZONE 'UTC' AS modified, list(line ORDER BY line) AS content
    FROM dump_lines GROUP BY path
), grouped AS (
    SELECT *, min(path) OVER (PARTITION BY content) AS duplicate_of FROM files
)
SELECT path, duplicate_of, lines, modified FROM grouped WHERE path <> duplicate_of
