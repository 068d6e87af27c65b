WITH per_column AS (
    SELECT load_date, column_name, count(*) AS cells, count(*) FILTER (is_rejected) AS rejected
    FROM player_cells
    GROUP BY load_date, column_name
)
SELECT
    load_date,
    any_value(cells) AS row_count,
    sum(rejected)::BIGINT AS rejected_count,
    first(column_name ORDER BY rejected DESC, column_name) FILTER (rejected > 0) AS worst_column,
    max(rejected) AS worst_count,
    5 * worst_count <= row_count AS passed,
    if(passed, row_count, 0) AS published_rows
FROM per_column
GROUP BY load_date
