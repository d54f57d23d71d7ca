SELECT client_id, count(*) AS files, sum(total_rows) AS total_rows, sum(invalid_count) AS invalid_rows,
       CASE WHEN sum(total_rows) = 0 THEN NULL ELSE 100.0 * sum(invalid_count) / sum(total_rows) END AS error_rate
FROM (SELECT DISTINCT * FROM ingest_ledger) GROUP BY client_id
