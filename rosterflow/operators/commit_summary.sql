SELECT _commit_version AS commit_version, min(_commit_timestamp) AS commit_time,
       count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS updates,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes
FROM (SELECT DISTINCT * FROM member_changes) GROUP BY _commit_version
