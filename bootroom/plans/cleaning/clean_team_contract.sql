SELECT row_id, team_contract, team_contract_start, team_contract_end
FROM cleaned(player_rows)
