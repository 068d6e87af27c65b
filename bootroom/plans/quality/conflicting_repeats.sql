SELECT id, update_version, column_name, count(DISTINCT cleaned_value) AS distinct_values, count(*) AS row_count
FROM player_cells JOIN cleaned(player_rows) USING (row_id)
WHERE id IS NOT NULL AND update_version IS NOT NULL AND column_name != 'index'
GROUP BY id, update_version, column_name
HAVING distinct_values > 1
