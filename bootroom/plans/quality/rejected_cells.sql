SELECT
    row_id, column_name, raw_value,
    CASE WHEN trim(raw_value, ' ') = '' THEN 'blank'
         WHEN regexp_full_match(trim(raw_value, ' '), CASE
             WHEN column_name IN ($RATINGS) THEN '[0-9]{3}\r?\n?'
             WHEN column_name IN ($STAR_SCORES) THEN '[0-9]\r?\n?'
             WHEN column_name IN ($TOTALS) THEN '[0-9]+(\.[0-9]*)?[\t-\r ]*'
             WHEN column_name = 'index' THEN '[\t-\r ]*[+-]?[0-9]+(\.[0-9]*)?[\t-\r ]*'
             WHEN column_name = 'age' THEN '[0-9]{2}\r?\n?'
             WHEN column_name = 'height' THEN '([0-9]+\.?|[0-9]*\.[0-9]+)cm\r?\n?'
             WHEN column_name = 'weight' THEN '([0-9]+\.?|[0-9]*\.[0-9]+)kg\r?\n?'
         END) THEN 'range'
         ELSE 'format' END AS reason
FROM player_cells
WHERE is_rejected
