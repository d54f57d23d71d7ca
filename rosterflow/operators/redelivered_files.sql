SELECT file_path, count(*) AS deliveries, count(DISTINCT content) AS contents,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM landing_files GROUP BY file_path HAVING count(*) > 1
