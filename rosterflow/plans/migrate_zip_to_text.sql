SELECT * REPLACE (CASE WHEN zip5 BETWEEN 0 AND 99999 THEN lpad(CAST(zip5 AS VARCHAR), 5, '0') ELSE CAST(zip5 AS VARCHAR) END AS zip5)
FROM member_master
