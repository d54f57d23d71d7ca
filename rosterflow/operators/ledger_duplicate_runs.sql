SELECT client_id, file_name, checksum, total_rows, valid_count, invalid_count, ingestion_time, run_id, count(*) AS copies
FROM ingest_ledger GROUP BY ALL HAVING count(*) > 1
