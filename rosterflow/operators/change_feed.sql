WITH matched AS (
  SELECT t.*, c.phone AS s_phone, c.email AS s_email, c.zip5 AS s_zip5, c.plan_id AS s_plan_id,
         c.creation_date AS s_creation_date, c.ingestion_time AS s_ingestion_time
  FROM member_master t JOIN collapsed_feed c
    ON t.member_id IS NOT DISTINCT FROM c.member_id AND t.first_name IS NOT DISTINCT FROM c.first_name
   AND t.last_name IS NOT DISTINCT FROM c.last_name
  WHERE c.creation_date > t.creation_date
)
SELECT member_id, first_name, last_name, dob, gender, phone, email, zip5, plan_id, file_name, client_id,
       creation_date, ingestion_time, 'update_preimage' AS _change_type FROM matched
UNION ALL
SELECT member_id, first_name, last_name, dob, gender, s_phone, s_email, s_zip5, s_plan_id, file_name, client_id,
       s_creation_date, s_ingestion_time, 'update_postimage' FROM matched
UNION ALL
SELECT c.*, 'insert' FROM collapsed_feed c
WHERE NOT EXISTS (
  SELECT 1 FROM member_master t
  WHERE t.member_id IS NOT DISTINCT FROM c.member_id AND t.first_name IS NOT DISTINCT FROM c.first_name
    AND t.last_name IS NOT DISTINCT FROM c.last_name)
