SELECT client_id,
  CASE WHEN raw_dob IS NULL THEN 'missing'
       WHEN regexp_matches(raw_dob, '\d{2}/\d{2}/\d{4}') THEN 'MM/dd/yyyy'
       WHEN regexp_matches(raw_dob, '\d{4}/\d{2}/\d{2}') THEN 'yyyy/dd/MM'
       WHEN contains(raw_dob, ' ') THEN 'dd MMM yyyy'
       WHEN regexp_matches(raw_dob, '\d{4}-\d{2}-\d{2}') THEN 'yyyy-MM-dd'
       ELSE 'none' END AS layout,
  count(*) AS rows, count(dob) AS parsed
FROM normalized_feed
GROUP BY ALL
