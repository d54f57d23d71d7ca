SELECT client_id, count(DISTINCT member_id) AS total_members,
       list_sort(list_distinct(list(member_id))) AS unique_members
FROM member_master GROUP BY client_id
