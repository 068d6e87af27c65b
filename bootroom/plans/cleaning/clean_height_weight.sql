SELECT row_id, height, weight
FROM cleaned(player_rows)
