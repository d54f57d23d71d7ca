WITH t AS (SELECT member_id, first_name, last_name, min(creation_date) AS mn FROM member_master GROUP BY ALL)
SELECT v.client_id, v.file_name, count(*) AS ignored
FROM valid_feed v JOIN t
  ON v.member_id IS NOT DISTINCT FROM t.member_id AND v.first_name IS NOT DISTINCT FROM t.first_name
 AND v.last_name IS NOT DISTINCT FROM t.last_name
WHERE NOT (t.mn < v.creation_date)
GROUP BY v.client_id, v.file_name
