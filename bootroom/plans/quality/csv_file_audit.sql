WITH widths AS (
    SELECT *, len(cells) AS fields, first(len(cells)) OVER (PARTITION BY file_id ORDER BY record_no) AS header
    FROM delivered_records
),
originals AS (
    SELECT file_id, if(content IS NULL, NULL, nullif(min(file_id) OVER (PARTITION BY content), file_id)) AS copy_of
    FROM player_files
)
SELECT
    file_id,
    coalesce(any_value(header), 0)::INT AS header_fields,
    count(*) FILTER (record_no > 0) AS record_count,
    count(*) FILTER (fields < header) AS short_records,
    count(*) FILTER (fields > header) AS long_records,
    count(*) FILTER (record_no > 0 AND contains(record, chr(10))) AS multi_line_records,
    copy_of
FROM originals LEFT JOIN widths USING (file_id)
GROUP BY file_id, copy_of
