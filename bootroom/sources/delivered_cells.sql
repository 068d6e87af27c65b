-- One row per data record and header field of every delivered file.
SELECT file_id, record_no, field_no, column_name, cells[field_no + 1] AS cell
FROM delivered_records JOIN delivered_headers USING (file_id)
WHERE record_no > 0
