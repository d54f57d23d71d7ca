WITH rows AS (
  SELECT client_id, CAST(date_trunc('week', creation_date) AS DATE) AS week_start, quarantine_reason FROM tagged_feed
),
weeks AS (SELECT client_id, week_start, count(*) AS records FROM rows GROUP BY ALL),
failing AS (
  SELECT client_id, week_start, reason, count(*) AS quarantined
  FROM (SELECT client_id, week_start, unnest(quarantine_reason) AS reason FROM rows) GROUP BY ALL
)
SELECT w.client_id, r.reason, w.week_start, w.records, coalesce(f.quarantined, 0) AS quarantined,
       100.0 * coalesce(f.quarantined, 0) / w.records AS invalid_pct
FROM weeks w JOIN (SELECT DISTINCT client_id, reason FROM failing) r ON w.client_id = r.client_id
LEFT JOIN failing f ON f.client_id = w.client_id AND f.reason = r.reason AND f.week_start IS NOT DISTINCT FROM w.week_start
