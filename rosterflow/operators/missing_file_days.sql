WITH days AS (
  SELECT client_id, CAST(unnest(generate_series(CAST(greatest(DATE '2025-01-01', onboarded_on) AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS missing_date
  FROM client_registry WHERE active
),
paths AS (SELECT file_path FROM enrollment_rows UNION ALL SELECT file_path FROM landing_files),
names AS (SELECT regexp_extract(file_path, '[^/]*$') AS fname FROM paths),
covered AS (
  SELECT DISTINCT split_part(fname, '_', 1) AS client_id,
    CASE WHEN len(string_split(fname, '_')) >= 2
          AND regexp_full_match(substr(string_split(fname, '_')[2], 1, 10), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(substr(string_split(fname, '_')[2], 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM names
)
SELECT client_id, missing_date FROM days
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.client_id = days.client_id AND c.d = days.missing_date)
