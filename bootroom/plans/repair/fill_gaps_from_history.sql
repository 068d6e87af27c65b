WITH filled AS (
    SELECT
        id, update_version,
        last_value(
            COLUMNS(['height', 'weight', 'preferred_foot', 'best_position', 'overall_rating', 'value']) IGNORE NULLS
        ) OVER (PARTITION BY id ORDER BY update_version),
        list_count([height, weight, len(preferred_foot), len(best_position), overall_rating, value]) AS known_before
    FROM player_snapshots
)
SELECT
    id, update_version, height, weight, preferred_foot, best_position, overall_rating, value,
    (list_count([height, weight, len(preferred_foot), len(best_position), overall_rating, value]) - known_before)::INT
        AS filled_count
FROM filled
