SELECT row_id, preferred_foot, best_position, COLUMNS([$WORK_RATES])
FROM cleaned(player_rows)
