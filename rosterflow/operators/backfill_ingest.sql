WITH bf_valid AS (SELECT * FROM valid_feed WHERE creation_date < DATE '2025-01-01'),
bf_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY member_id, first_name, last_name
      ORDER BY creation_date, file_name, phone NULLS FIRST, email NULLS FIRST, zip5 NULLS FIRST,
               plan_id NULLS FIRST, dob NULLS FIRST, gender NULLS FIRST) AS rn
    FROM bf_valid) WHERE rn = 1
),
bf_newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY member_id, first_name, last_name
      ORDER BY creation_date DESC, file_name, phone NULLS FIRST, email NULLS FIRST, zip5 NULLS FIRST,
               plan_id NULLS FIRST, dob NULLS FIRST, gender NULLS FIRST) AS rn
    FROM bf_valid) WHERE rn = 1
),
backfill_collapsed AS (
  SELECT f.member_id, f.first_name, f.last_name, f.dob, f.gender, n.phone, n.email, n.zip5, n.plan_id,
         f.file_name, f.client_id, n.creation_date, n.ingestion_time
  FROM bf_first f JOIN bf_newest n
    ON f.member_id IS NOT DISTINCT FROM n.member_id AND f.first_name IS NOT DISTINCT FROM n.first_name
   AND f.last_name IS NOT DISTINCT FROM n.last_name
),
matched AS (
  SELECT t.*, c.phone AS s_phone, c.email AS s_email, c.zip5 AS s_zip5, c.plan_id AS s_plan_id,
         c.creation_date AS s_creation_date, c.ingestion_time AS s_ingestion_time,
         coalesce(c.creation_date > t.creation_date, false) AS newer
  FROM member_master t LEFT JOIN backfill_collapsed c
    ON t.member_id IS NOT DISTINCT FROM c.member_id AND t.first_name IS NOT DISTINCT FROM c.first_name
   AND t.last_name IS NOT DISTINCT FROM c.last_name
)
SELECT member_id, first_name, last_name, dob, gender,
       CASE WHEN newer THEN s_phone ELSE phone END AS phone,
       CASE WHEN newer THEN s_email ELSE email END AS email,
       CASE WHEN newer THEN s_zip5 ELSE zip5 END AS zip5,
       CASE WHEN newer THEN s_plan_id ELSE plan_id END AS plan_id,
       file_name, client_id,
       CASE WHEN newer THEN s_creation_date ELSE creation_date END AS creation_date,
       CASE WHEN newer THEN s_ingestion_time ELSE ingestion_time END AS ingestion_time
FROM matched
UNION ALL
SELECT c.* FROM backfill_collapsed c
WHERE NOT EXISTS (
  SELECT 1 FROM member_master t
  WHERE t.member_id IS NOT DISTINCT FROM c.member_id AND t.first_name IS NOT DISTINCT FROM c.first_name
    AND t.last_name IS NOT DISTINCT FROM c.last_name)
