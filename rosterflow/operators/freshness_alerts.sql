WITH c AS (
  SELECT client_id, expected_every_hours FROM client_registry
  WHERE active AND onboarded_on <= DATE '2026-01-01'
),
last AS (
  SELECT client_id, max(ingestion_time) AS last_ingestion FROM ingest_ledger
  WHERE ingestion_time <= TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY client_id
)
SELECT c.client_id, l.last_ingestion,
       (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(l.last_ingestion)) / 3600000000.0 AS hours_since
FROM c LEFT JOIN last l USING (client_id)
WHERE l.last_ingestion IS NULL
   OR (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(l.last_ingestion)) / 3600000000.0 > c.expected_every_hours
