SELECT client_id, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', creation_date, DATE '2026-01-01') > 180) AS stale_rows
FROM member_master GROUP BY client_id
