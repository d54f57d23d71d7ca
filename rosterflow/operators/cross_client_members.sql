SELECT member_id, list_sort(list(DISTINCT client_id)) AS clients, count(DISTINCT client_id) AS client_count
FROM valid_feed GROUP BY member_id HAVING count(DISTINCT client_id) > 1
