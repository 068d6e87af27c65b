SELECT row_id, age, COLUMNS([$STAR_SCORES])
FROM cleaned(player_rows)
