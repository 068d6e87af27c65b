SELECT row_id, COLUMNS([$NAMES])
FROM cleaned(player_rows)
