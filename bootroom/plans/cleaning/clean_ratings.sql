SELECT row_id, COLUMNS([$RATINGS])
FROM cleaned(player_rows)
