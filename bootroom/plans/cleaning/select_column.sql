SELECT team_name FROM player_rows
