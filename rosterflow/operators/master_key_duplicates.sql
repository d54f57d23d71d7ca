SELECT member_id, first_name, last_name, count(*) AS rows
FROM member_master GROUP BY member_id, first_name, last_name HAVING count(*) > 1
