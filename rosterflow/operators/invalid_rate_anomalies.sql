WITH r AS (SELECT *, 100.0 * invalid_count / total_rows AS rate FROM (SELECT DISTINCT * FROM ingest_ledger) WHERE total_rows > 0),
s AS (SELECT client_id, count(*) AS n, avg(rate) AS mean, stddev_pop(rate) AS stddev FROM r GROUP BY client_id)
SELECT r.client_id, r.file_name, r.ingestion_time, r.rate, s.mean, s.stddev
FROM r JOIN s USING (client_id)
WHERE s.n >= 6 AND s.stddev > 0 AND r.rate > s.mean + 2 * s.stddev
