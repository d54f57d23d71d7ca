SELECT phone, count(DISTINCT member_id) AS members FROM valid_feed WHERE phone IS NOT NULL
GROUP BY phone HAVING count(DISTINCT member_id) > 1
