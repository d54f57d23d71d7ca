-- The validated roster feed as views: normalized rows, rows tagged with their failed
-- rules, distinct valid rows with their file's record count, and quarantined rows.
-- Shape tests are unanchored searches; the parse itself must fit the whole text.
normalized_feed AS (
  SELECT
    CASE WHEN regexp_full_match(member_id, '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(member_id, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS member_id,
    first_name,
    last_name,
    CASE
      WHEN regexp_matches(dob, '\d{2}/\d{2}/\d{4}') THEN
        CASE WHEN regexp_full_match(dob, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(dob, '%m/%d/%Y') AS DATE) END
      WHEN regexp_matches(dob, '\d{4}/\d{2}/\d{2}') THEN
        CASE WHEN regexp_full_match(dob, '\d{4}/\d{2}/\d{2}') THEN CAST(try_strptime(dob, '%Y/%d/%m') AS DATE) END
      WHEN contains(dob, ' ') THEN
        CASE WHEN regexp_full_match(dob, '\d{2} [A-Za-z]{3} \d{4}') THEN CAST(try_strptime(dob, '%d %b %Y') AS DATE) END
      WHEN regexp_matches(dob, '\d{4}-\d{2}-\d{2}') THEN
        CASE WHEN regexp_full_match(dob, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END
    END AS dob,
    CASE WHEN gender IN ('F', 'f') THEN 'FEMALE' WHEN gender IN ('M', 'm') THEN 'MALE' ELSE upper(gender) END AS gender,
    regexp_replace(phone, '[()\-\s]', '', 'g') AS phone,
    email,
    CASE WHEN regexp_full_match(substr(trim(zip5, ' '), 1, 5), '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(substr(trim(zip5, ' '), 1, 5), ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS zip5,
    plan_id,
    file_path,
    regexp_extract(file_path, '[^/]*$') AS file_name,
    split_part(regexp_extract(file_path, '[^/]*$'), '_', 1) AS client_id,
    CASE WHEN len(string_split(regexp_extract(file_path, '[^/]*$'), '_')) >= 2
          AND regexp_full_match(substr(string_split(regexp_extract(file_path, '[^/]*$'), '_')[2], 1, 10), '\d{4}-\d{2}-\d{2}')
         THEN CAST(try_strptime(substr(string_split(regexp_extract(file_path, '[^/]*$'), '_')[2], 1, 10), '%Y-%m-%d') AS DATE)
    END AS creation_date,
    enrollment_rows.dob AS raw_dob
  FROM enrollment_rows
),
tagged_feed AS (
  SELECT *,
    list_filter([
      CASE WHEN member_id IS NULL OR plan_id IS NULL OR NOT starts_with(plan_id, 'PLN')
           THEN 'Missing or invalid member_id/plan_id' END,
      CASE WHEN member_id IS NULL THEN 'Invalid member_id format (cannot cast to int)' END,
      CASE WHEN dob IS NULL THEN 'Invalid or unparsable dob' END,
      CASE WHEN creation_date IS NULL THEN 'Invalid file name date' END
    ], lambda x: x IS NOT NULL) AS quarantine_reason,
    TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingestion_time
  FROM normalized_feed
),
file_totals AS (
  SELECT file_path, count(*) AS total_rows FROM enrollment_rows GROUP BY file_path
),
valid_feed AS (
  SELECT DISTINCT member_id, first_name, last_name, dob, gender, phone, email, zip5, plan_id,
         file_name, client_id, creation_date, ingestion_time, total_rows
  FROM tagged_feed JOIN file_totals USING (file_path)
  WHERE len(quarantine_reason) = 0
),
quarantine_feed AS (
  SELECT member_id, first_name, last_name, dob, gender, phone, email, zip5, plan_id,
         file_path, quarantine_reason, ingestion_time
  FROM tagged_feed
  WHERE len(quarantine_reason) > 0
),
first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY member_id, first_name, last_name
      ORDER BY creation_date, file_name, phone NULLS FIRST, email NULLS FIRST, zip5 NULLS FIRST,
               plan_id NULLS FIRST, dob NULLS FIRST, gender NULLS FIRST) AS rn
    FROM valid_feed) WHERE rn = 1
),
newest_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY member_id, first_name, last_name
      ORDER BY creation_date DESC, file_name, phone NULLS FIRST, email NULLS FIRST, zip5 NULLS FIRST,
               plan_id NULLS FIRST, dob NULLS FIRST, gender NULLS FIRST) AS rn
    FROM valid_feed) WHERE rn = 1
),
collapsed_feed AS (
  SELECT f.member_id, f.first_name, f.last_name, f.dob, f.gender, n.phone, n.email, n.zip5, n.plan_id,
         f.file_name, f.client_id, n.creation_date, n.ingestion_time
  FROM first_rows f JOIN newest_rows n
    ON f.member_id IS NOT DISTINCT FROM n.member_id AND f.first_name IS NOT DISTINCT FROM n.first_name
   AND f.last_name IS NOT DISTINCT FROM n.last_name
)
