SELECT q.file_path, q.client_id, q.creation_date, q.member_id, q.first_name, q.last_name, q.quarantine_reason
FROM tagged_feed q
WHERE len(q.quarantine_reason) > 0
  AND (q.member_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM valid_feed v
    WHERE v.client_id = q.client_id AND v.member_id = q.member_id
      AND v.first_name IS NOT DISTINCT FROM q.first_name AND v.last_name IS NOT DISTINCT FROM q.last_name
      AND (q.creation_date IS NULL OR v.creation_date >= q.creation_date)))
