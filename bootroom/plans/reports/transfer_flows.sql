WITH steps AS (
    SELECT id, value, team_name AS to_team, lag(team_name) OVER (PARTITION BY id ORDER BY update_version) AS from_team
    FROM player_snapshots
    WHERE team_name != ''
)
SELECT from_team, to_team, count(*) AS move_count, count(DISTINCT id) AS player_count, sum(value) AS total_value
FROM steps
WHERE from_team != to_team
GROUP BY from_team, to_team
