SELECT
    update_version,
    upper(best_position) AS position_code,
    row_number() OVER (
        PARTITION BY update_version, position_code ORDER BY overall_rating DESC, potential DESC NULLS LAST, id
    )::INT AS rank_no,
    id, short_name, team_name, overall_rating, potential, value
FROM player_snapshots
WHERE best_position IS NOT NULL AND overall_rating IS NOT NULL
QUALIFY rank_no <= 10
