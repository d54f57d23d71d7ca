WITH per_date AS (
  SELECT * FROM (
    SELECT member_id, first_name, last_name, creation_date, phone, email, zip5, plan_id,
           row_number() OVER (PARTITION BY member_id, first_name, last_name, creation_date
                              ORDER BY file_name, phone NULLS FIRST, email NULLS FIRST, zip5 NULLS FIRST, plan_id NULLS FIRST) AS rn
    FROM valid_feed) WHERE rn = 1
),
marked AS (
  SELECT *, lag(phone) OVER w AS p_phone, lag(email) OVER w AS p_email, lag(zip5) OVER w AS p_zip5,
         lag(plan_id) OVER w AS p_plan_id, row_number() OVER w AS n
  FROM per_date WINDOW w AS (PARTITION BY member_id, first_name, last_name ORDER BY creation_date)
),
versions AS (
  SELECT * FROM marked
  WHERE n = 1 OR phone IS DISTINCT FROM p_phone OR email IS DISTINCT FROM p_email
     OR zip5 IS DISTINCT FROM p_zip5 OR plan_id IS DISTINCT FROM p_plan_id
)
SELECT member_id, first_name, last_name, phone, email, zip5, plan_id, creation_date AS valid_from,
       lead(creation_date) OVER (PARTITION BY member_id, first_name, last_name ORDER BY creation_date) AS valid_to
FROM versions
