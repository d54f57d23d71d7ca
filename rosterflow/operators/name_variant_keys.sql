SELECT member_id, lower(trim(first_name)) AS first_folded, lower(trim(last_name)) AS last_folded, count(*) AS variants
FROM (SELECT DISTINCT member_id, first_name, last_name FROM valid_feed)
GROUP BY ALL HAVING count(*) > 1
