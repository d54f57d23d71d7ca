WITH prof AS (
  SELECT split_part(regexp_extract(file_path, '[^/]*$'), '_', 1) AS client_id,
    CASE WHEN dob IS NULL THEN 'missing'
         WHEN regexp_matches(dob, '\d{2}/\d{2}/\d{4}') THEN 'MM/dd/yyyy'
         WHEN regexp_matches(dob, '\d{4}/\d{2}/\d{2}') THEN 'yyyy/dd/MM'
         WHEN contains(dob, ' ') THEN 'dd MMM yyyy'
         WHEN regexp_matches(dob, '\d{4}-\d{2}-\d{2}') THEN 'yyyy-MM-dd'
         ELSE 'none' END AS layout, count(*) AS rows
  FROM enrollment_rows GROUP BY ALL
),
known AS (SELECT * FROM prof WHERE layout NOT IN ('none', 'missing')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY rows DESC, layout) AS rn,
                  sum(rows) OVER (PARTITION BY client_id) AS known_rows FROM known)
SELECT r.client_id, g.dob_layout AS configured, r.layout AS observed, r.rows / r.known_rows AS share
FROM ranked r JOIN client_registry g ON g.client_id = r.client_id
WHERE r.rn = 1 AND r.layout <> g.dob_layout
