WITH per_client AS (SELECT client_id, count(*) AS records FROM tagged_feed GROUP BY client_id),
failing AS (
  SELECT client_id, reason, count(*) AS failing
  FROM (SELECT client_id, unnest(quarantine_reason) AS reason FROM tagged_feed) GROUP BY ALL
)
SELECT f.client_id, f.reason, f.failing, p.records, 100.0 * f.failing / p.records AS share_pct
FROM failing f JOIN per_client p ON f.client_id = p.client_id
