WITH known AS (
    SELECT row_id, column_name, cleaned_value FROM player_cells
    WHERE column_name IN ($DESCRIPTIVE_COLUMNS) AND cleaned_value IS NOT NULL
),
groups AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, count(*) AS size,
           list_max(map_values(histogram(b.cleaned_value))) AS majority
    FROM known a JOIN known b USING (row_id)
    GROUP BY determinant, dependent, a.cleaned_value
)
SELECT
    determinant, dependent,
    coalesce(sum(size), 0)::BIGINT AS pair_count,
    count(size) AS group_count,
    count(*) FILTER (majority < size) AS broken_groups,
    coalesce(sum(size - majority), 0)::BIGINT AS violating_rows,
    1 - violating_rows / nullif(pair_count - group_count, 0) AS strength
FROM unnest([$DESCRIPTIVE_COLUMNS]) AS firsts(determinant)
JOIN unnest([$DESCRIPTIVE_COLUMNS]) AS seconds(dependent) ON determinant != dependent
LEFT JOIN groups USING (determinant, dependent)
GROUP BY determinant, dependent
