SELECT split_part(regexp_extract(file_path, '[^/]*$'), '_', 1) AS client_id, regexp_extract(file_path, '[^/]*$') AS file_name,
       reason, count(*) AS quarantined
FROM (SELECT file_path, unnest(quarantine_reason) AS reason FROM quarantine_feed)
GROUP BY ALL
