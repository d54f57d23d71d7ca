SELECT client_id, count(DISTINCT member_id) AS members FROM member_master GROUP BY client_id
