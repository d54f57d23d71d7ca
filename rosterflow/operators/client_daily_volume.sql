WITH r AS (SELECT client_id, creation_date, count(DISTINCT file_path) AS files, count(*) AS records
           FROM normalized_feed GROUP BY ALL),
v AS (SELECT client_id, creation_date, count(*) AS valid_rows, count(DISTINCT member_id) AS members
      FROM valid_feed GROUP BY ALL)
SELECT r.client_id, r.creation_date, r.files, r.records, coalesce(v.valid_rows, 0) AS valid_rows,
       coalesce(v.members, 0) AS members
FROM r LEFT JOIN v ON r.client_id IS NOT DISTINCT FROM v.client_id AND r.creation_date IS NOT DISTINCT FROM v.creation_date
