WITH target AS (
  SELECT min(m.member_id) AS member_id FROM member_master m
  WHERE m.member_id IN (SELECT member_id FROM member_changes)
)
SELECT * FROM member_master WHERE member_id IS DISTINCT FROM (SELECT member_id FROM target)
