WITH d AS (
  SELECT DISTINCT file_path, arrival_time, regexp_extract(file_path, '[^/]*$') AS file_name,
         (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(arrival_time)) / 3600000000.0 AS hours_waiting
  FROM landing_files
)
SELECT file_path, arrival_time, file_name, split_part(file_name, '_', 1) AS client_id, hours_waiting
FROM d WHERE hours_waiting >= 24 AND NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.file_name = d.file_name)
