WITH keys AS (SELECT DISTINCT member_id, first_name, last_name FROM valid_feed)
SELECT k.member_id, k.first_name, k.last_name, count(t.one) AS master_rows
FROM keys k LEFT JOIN (SELECT member_id, first_name, last_name, 1 AS one FROM member_master) t
  ON k.member_id IS NOT DISTINCT FROM t.member_id AND k.first_name IS NOT DISTINCT FROM t.first_name
 AND k.last_name IS NOT DISTINCT FROM t.last_name
GROUP BY k.member_id, k.first_name, k.last_name
