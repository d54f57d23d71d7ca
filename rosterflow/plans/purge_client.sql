WITH largest AS (
  SELECT client_id FROM member_master GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
)
SELECT * FROM member_master WHERE client_id <> (SELECT client_id FROM largest)
