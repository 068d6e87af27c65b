WITH runs AS (
    SELECT
        id, update_version, team_name,
        row_number() OVER (PARTITION BY id ORDER BY update_version)
            - row_number() OVER (PARTITION BY id, team_name ORDER BY update_version) AS run
    FROM player_snapshots
    WHERE team_name != ''
)
SELECT
    id,
    min(update_version) AS from_version,
    max(update_version) AS last_version,
    team_name,
    lead(min(update_version)) OVER (PARTITION BY id ORDER BY min(update_version)) AS next_version,
    count(*) AS version_count
FROM runs
GROUP BY id, team_name, run
