SELECT
    row_id,
    (count(*) FILTER (is_rejected))::INT AS rejected_count,
    CASE WHEN bool_or(column_name = 'id' AND cleaned_value IS NULL) THEN 'no_id'
         WHEN bool_or(column_name = 'update_version' AND cleaned_value IS NULL) THEN 'no_version'
         WHEN rejected_count > 8 THEN 'too_dirty'
         ELSE 'accepted' END AS status
FROM player_cells
GROUP BY row_id
