WITH names AS (SELECT member_id, count(*) AS name_pairs FROM (SELECT DISTINCT member_id, first_name, last_name FROM valid_feed) GROUP BY member_id),
r AS (SELECT member_id, count(*) AS rows FROM valid_feed GROUP BY member_id)
SELECT member_id, name_pairs, rows FROM names JOIN r USING (member_id) WHERE name_pairs > 5
