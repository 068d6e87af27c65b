WITH records AS (
    SELECT
        row_id, load_date,
        max(list_position([$SOURCE_COLUMNS], column_name)) FILTER (trim(raw_value, ' ') != '') AS last_filled,
        (count(*) - coalesce(last_filled, 0))::INT AS lost_cells,
        CASE WHEN last_filled IS NULL THEN 'empty'
             WHEN count(*) FILTER (raw_value = column_name) > count(*) / 2 THEN 'header_copy'
             WHEN lost_cells > 0 THEN 'cut_short' END AS fault
    FROM player_cells
    GROUP BY row_id, load_date
)
SELECT
    row_id, load_date, fault, [$SOURCE_COLUMNS][last_filled] AS last_filled_column, lost_cells,
    fault != 'cut_short' OR lost_cells >= 6 AS is_certain
FROM records
WHERE fault IS NOT NULL
