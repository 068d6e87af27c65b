SELECT row_id, value, wage, release_clause
FROM cleaned(player_rows)
