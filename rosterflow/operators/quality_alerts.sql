SELECT l.client_id, l.file_name, l.ingestion_time,
       CAST(round(CAST(l.invalid_count AS DECIMAL(38, 10)) * 100 / l.total_rows, 2) AS DOUBLE) AS error_rate,
       coalesce(r.max_invalid_pct, 5.0) AS threshold
FROM (SELECT DISTINCT * FROM ingest_ledger) l LEFT JOIN client_registry r ON r.client_id = l.client_id
WHERE l.total_rows > 0 AND 100.0 * l.invalid_count / l.total_rows > coalesce(r.max_invalid_pct, 5.0)
