-- Every source cell of the player table, raw and cleaned (as text).
WITH cleaned_text AS (
    SELECT row_id, COLUMNS([$SOURCE_COLUMNS])::VARCHAR FROM cleaned(player_rows)
)
SELECT
    row_id, load_date, column_name, raw_value, cleaned_value,
    raw_value IS NOT NULL AND cleaned_value IS NULL AS is_rejected
FROM (FROM player_rows UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS([$SOURCE_COLUMNS]))))
LEFT JOIN (FROM cleaned_text UNPIVOT (cleaned_value FOR column_name IN (COLUMNS([$SOURCE_COLUMNS]))))
    USING (row_id, column_name)
