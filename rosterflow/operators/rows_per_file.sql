SELECT file_path, count(*) AS total_rows FROM enrollment_rows GROUP BY file_path
