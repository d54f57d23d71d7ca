SELECT zip5, count(DISTINCT member_id) AS members
FROM member_master WHERE zip5 IS NOT NULL
GROUP BY zip5 ORDER BY members DESC, zip5 ASC LIMIT 5
