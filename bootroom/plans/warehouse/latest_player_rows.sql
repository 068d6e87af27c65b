SELECT
    id, row_id, update_version, full_name, team_name, best_position, age, overall_rating, potential, value, wage,
    min(update_version) OVER player AS first_version,
    count(*) OVER player AS version_count,
    update_version = max(update_version) OVER () AS still_listed
FROM player_snapshots
WINDOW player AS (PARTITION BY id)
QUALIFY update_version = max(update_version) OVER player
