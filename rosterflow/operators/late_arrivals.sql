WITH d AS (SELECT DISTINCT file_path, arrival_time FROM landing_files),
n AS (
  SELECT file_path, regexp_extract(file_path, '[^/]*$') AS fname, arrival_time FROM d
),
dated AS (
  SELECT file_path, split_part(fname, '_', 1) AS client_id,
    CASE WHEN len(string_split(fname, '_')) >= 2
          AND regexp_full_match(substr(string_split(fname, '_')[2], 1, 10), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(substr(string_split(fname, '_')[2], 1, 10), '%Y-%m-%d') AS DATE) END AS creation_date,
    arrival_time
  FROM n
)
SELECT file_path, client_id, creation_date, arrival_time,
       (epoch_us(arrival_time) - CAST(date_diff('day', DATE '1970-01-01', creation_date) AS BIGINT) * 86400000000) / 3600000000.0 AS hours_late
FROM dated
WHERE creation_date IS NOT NULL
  AND (epoch_us(arrival_time) - CAST(date_diff('day', DATE '1970-01-01', creation_date) AS BIGINT) * 86400000000) / 3600000000.0 > 48
