SELECT
    column_name,
    regexp_replace(regexp_replace(raw_value, '[\pL\pM]+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS cell_count,
    count(*) FILTER (is_rejected) AS rejected,
    min(raw_value) AS example
FROM player_cells
WHERE raw_value IS NOT NULL
GROUP BY column_name, shape
