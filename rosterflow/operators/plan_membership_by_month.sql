SELECT plan_id, CAST(date_trunc('month', creation_date) AS DATE) AS month, count(DISTINCT member_id) AS members
FROM valid_feed GROUP BY ALL
