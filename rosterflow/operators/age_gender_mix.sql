SELECT client_id, gender,
  CASE WHEN dob IS NULL THEN 'unknown'
       WHEN dob > DATE '2025-12-31' THEN 'future'
       WHEN date_sub('year', dob, DATE '2025-12-31') < 18 THEN '0-17'
       WHEN date_sub('year', dob, DATE '2025-12-31') < 35 THEN '18-34'
       WHEN date_sub('year', dob, DATE '2025-12-31') < 50 THEN '35-49'
       WHEN date_sub('year', dob, DATE '2025-12-31') < 65 THEN '50-64'
       ELSE '65+' END AS band,
  count(*) AS rows
FROM member_master GROUP BY ALL
