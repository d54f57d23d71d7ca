SELECT CASE WHEN member_id IS NOT NULL THEN sha256('s3' || CAST(member_id AS VARCHAR)) END AS member_id,
       year(dob) AS dob, gender,
       CASE WHEN zip5 IS NOT NULL THEN substr(lpad(CAST(zip5 AS VARCHAR), 5, '0'), 1, 3) END AS zip5,
       plan_id, file_name, client_id, creation_date, ingestion_time
FROM member_master
