SELECT row_id, "index", update_version, id
FROM cleaned(player_rows)
