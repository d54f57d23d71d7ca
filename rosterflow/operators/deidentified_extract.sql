WITH g AS (
  SELECT member_id, plan_id, gender, CAST(year(dob) // 10 * 10 AS INTEGER) AS birth_decade,
         CASE WHEN zip5 BETWEEN 0 AND 99999 THEN CAST(zip5 // 10000 AS VARCHAR) END AS region
  FROM member_master
),
large AS (SELECT birth_decade, gender, region FROM g GROUP BY ALL HAVING count(DISTINCT member_id) >= 5)
SELECT g.birth_decade, g.gender, g.region, g.plan_id
FROM g JOIN large l ON g.birth_decade IS NOT DISTINCT FROM l.birth_decade
  AND g.gender IS NOT DISTINCT FROM l.gender AND g.region IS NOT DISTINCT FROM l.region
