SELECT file_name, client_id,
       CASE WHEN total_rows = 0 THEN NULL
            ELSE round(CAST(invalid_count AS DECIMAL(38, 10)) * 100 / total_rows, 2) END AS ingestion_error_rate
FROM ingest_ledger
