-- Members, audited files and latest ingestion per client found in either table.
SELECT c.client_id,
       (SELECT count(DISTINCT member_id) FROM member_master m WHERE m.client_id = c.client_id) AS members,
       (SELECT count(DISTINCT file_name) FROM ingest_ledger l WHERE l.client_id = c.client_id) AS files,
       (SELECT max(ingestion_time) FROM ingest_ledger l WHERE l.client_id = c.client_id) AS last_ingestion
FROM (SELECT client_id FROM member_master UNION SELECT client_id FROM ingest_ledger) c
