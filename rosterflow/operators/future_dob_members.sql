SELECT DISTINCT member_id, first_name, last_name, dob, file_name FROM valid_feed WHERE dob > creation_date
