SELECT
    update_version, team_name, year(team_contract_end)::INT AS end_year,
    count(*) AS player_count,
    sum(value) AS total_value,
    sum(count(*)) OVER (PARTITION BY update_version, team_name ORDER BY team_contract_end)
        / sum(count(*)) OVER (PARTITION BY update_version, team_name) AS expired_share
FROM player_snapshots
WHERE team_name != '' AND team_contract_end IS NOT NULL
GROUP BY update_version, team_name, team_contract_end
