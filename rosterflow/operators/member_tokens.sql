SELECT DISTINCT member_id, sha256('s3:' || CAST(member_id AS VARCHAR)) AS token FROM member_master WHERE member_id IS NOT NULL
