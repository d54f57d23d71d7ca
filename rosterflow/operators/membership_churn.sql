SELECT client_id, CAST(date_trunc('month', _commit_timestamp AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) FILTER (WHERE _change_type = 'insert') AS added,
       count(*) FILTER (WHERE _change_type = 'delete') AS removed
FROM (SELECT DISTINCT * FROM member_changes) WHERE _change_type IN ('insert', 'delete')
GROUP BY ALL
