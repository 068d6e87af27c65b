SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value)::INT AS rank_no,
    raw_value,
    count(*) AS cell_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM player_cells
WHERE is_rejected
GROUP BY column_name, raw_value
QUALIFY rank_no <= 10
