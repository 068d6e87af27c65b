-- The column names of every delivered file, after empty and repeated ones are renamed.
WITH fields AS (
    SELECT file_id, (generate_subscripts(cells, 1) - 1)::INT AS field_no, unnest(cells) AS written
    FROM delivered_records
    WHERE record_no = 0
)
SELECT
    file_id,
    field_no,
    CASE WHEN written IS NULL THEN '_c' || field_no
         WHEN count(*) OVER (PARTITION BY file_id, lower(written)) > 1 THEN written || field_no
         ELSE written END AS column_name,
    [$SOURCE_COLUMNS, 'trim', 'url', 'performance', 'total_performance', 'date', 'price', 'stars', 'work_rate']
        AS ruled_names
FROM fields
