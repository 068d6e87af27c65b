WITH records AS (
    PIVOT delivered_cells ON column_name IN ($SOURCE_COLUMNS) USING any_value(cell) GROUP BY file_id, record_no
),
players AS (SELECT * EXCLUDE (record_no) FROM cleaned(records))
SELECT * FROM packed(players)
