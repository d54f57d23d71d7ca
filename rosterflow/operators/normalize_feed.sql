SELECT member_id, first_name, last_name, dob, gender, phone, email, zip5, plan_id, file_path, file_name, client_id, creation_date FROM normalized_feed
