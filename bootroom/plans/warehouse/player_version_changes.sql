WITH steps AS (
    SELECT
        id, update_version, row_id,
        lag(row_id) OVER career AS previous_row_id,
        lag(update_version) OVER career AS previous_version,
        overall_rating - lag(overall_rating) OVER career AS rating_change
    FROM player_snapshots
    WINDOW career AS (PARTITION BY id ORDER BY update_version)
)
SELECT
    id, update_version, previous_version,
    count(*)::INT AS changed_count,
    string_agg(later.column_name, ',' ORDER BY later.column_name) AS changed_columns,
    rating_change
FROM steps
JOIN player_cells AS later ON later.row_id = steps.row_id
JOIN player_cells AS earlier ON earlier.row_id = steps.previous_row_id AND earlier.column_name = later.column_name
WHERE later.column_name NOT IN ('update_version', 'index')
    AND later.cleaned_value IS DISTINCT FROM earlier.cleaned_value
GROUP BY id, update_version, previous_version, rating_change
