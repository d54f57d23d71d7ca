WITH per_file AS (
  SELECT file_path, count(*) AS total_rows,
         count(*) FILTER (WHERE len(quarantine_reason) > 0) AS quarantined_count
  FROM tagged_feed GROUP BY file_path
),
valid_per_file AS (
  SELECT file_path, count(*) AS valid_count FROM (
    SELECT DISTINCT file_path, member_id, first_name, last_name, dob, gender, phone, email, zip5, plan_id,
           file_name, client_id, creation_date
    FROM tagged_feed WHERE len(quarantine_reason) = 0
  ) GROUP BY file_path
)
SELECT split_part(regexp_extract(p.file_path, '[^/]*$'), '_', 1) AS client_id,
       regexp_extract(p.file_path, '[^/]*$') AS file_name,
       p.file_path,
       p.total_rows,
       coalesce(v.valid_count, 0) AS valid_count,
       p.total_rows - coalesce(v.valid_count, 0) AS invalid_count,
       p.quarantined_count,
       p.total_rows - coalesce(v.valid_count, 0) - p.quarantined_count AS duplicate_count,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingestion_time,
       'rosterflow-20260101' AS run_id
FROM per_file p LEFT JOIN valid_per_file v USING (file_path)
