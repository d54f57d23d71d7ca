WITH rows AS (
  SELECT *, split_part(regexp_extract(file_path, '[^/]*$'), '_', 1) AS cid, row_number() OVER () AS rid FROM enrollment_rows
),
checks AS (
  SELECT r.rid, u.rule_id, u.reason,
    CASE u.column_name WHEN 'member_id' THEN r.member_id WHEN 'first_name' THEN r.first_name
      WHEN 'last_name' THEN r.last_name WHEN 'dob' THEN r.dob WHEN 'gender' THEN r.gender
      WHEN 'phone' THEN r.phone WHEN 'email' THEN r.email WHEN 'zip5' THEN r.zip5
      WHEN 'plan_id' THEN r.plan_id END AS v,
    u.check_kind, u.argument
  FROM rows r JOIN client_rules u ON u.client_id = r.cid AND u.enabled
),
failed AS (
  SELECT * FROM checks WHERE
    CASE check_kind
      WHEN 'required' THEN v IS NULL OR regexp_full_match(v, '\s*')
      WHEN 'prefix' THEN v IS NULL OR NOT starts_with(v, argument)
      WHEN 'pattern' THEN v IS NULL OR NOT regexp_full_match(v, argument)
      WHEN 'max_length' THEN coalesce(length(v) > TRY_CAST(argument AS INTEGER), false)
      WHEN 'one_of' THEN v IS NULL OR NOT list_contains(string_split(argument, '|'), v)
      ELSE false END
),
agg AS (SELECT rid, list(rule_id ORDER BY rule_id) AS failed_rules, list(reason ORDER BY rule_id) AS reasons FROM failed GROUP BY rid)
SELECT r.member_id, r.first_name, r.last_name, r.dob, r.gender, r.phone, r.email, r.zip5, r.plan_id, r.file_path,
       a.failed_rules, a.reasons
FROM rows r JOIN agg a USING (rid)
