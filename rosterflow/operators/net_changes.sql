WITH steps AS (
  SELECT DISTINCT * FROM member_changes WHERE _commit_version > 60 AND _commit_version <= 120
),
net AS (
  SELECT member_id, first_name, last_name, dob, gender, phone, email, zip5, plan_id, file_name, client_id, creation_date, ingestion_time,
         count(*) FILTER (WHERE _change_type IN ('insert', 'update_postimage'))
         - count(*) FILTER (WHERE _change_type IN ('delete', 'update_preimage')) AS net
  FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (net), CASE WHEN net > 0 THEN 'add' ELSE 'remove' END AS change, abs(net) AS copies FROM net WHERE net <> 0
