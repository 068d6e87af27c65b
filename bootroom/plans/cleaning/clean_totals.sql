SELECT row_id, COLUMNS([$TOTALS])
FROM cleaned(player_rows)
