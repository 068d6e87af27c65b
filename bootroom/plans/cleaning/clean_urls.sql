SELECT row_id, COLUMNS([$LINKS])
FROM cleaned(player_rows)
