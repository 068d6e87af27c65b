SELECT
    column_name,
    count(DISTINCT file_id) AS file_count,
    min(file_id) AS first_file_id,
    any_value(lower(trim(column_name, ' '))) FILTER (lower(trim(column_name, ' ')) IN ruled_names) AS near_name
FROM delivered_headers
WHERE column_name NOT IN ruled_names
GROUP BY column_name
