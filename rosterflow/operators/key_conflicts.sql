SELECT member_id, file_name, count(*) AS rows FROM valid_feed GROUP BY ALL HAVING count(*) > 1
