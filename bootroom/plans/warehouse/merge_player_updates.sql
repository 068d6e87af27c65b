WITH offers AS (
    SELECT *, false AS is_update FROM cleaned(player_rows)
    UNION ALL BY NAME
    SELECT *, true AS is_update FROM cleaned(player_updates)
)
SELECT
    id, update_version, short_name, team_name, best_position, age, overall_rating, potential, value, wage, joined,
    team_contract, team_contract_start, team_contract_end,
    CASE WHEN NOT is_update THEN 'kept'
         WHEN bool_and(is_update) OVER (PARTITION BY id) THEN 'inserted'
         ELSE 'updated' END AS outcome
FROM offers
WHERE id IS NOT NULL AND update_version IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY update_version DESC, is_update DESC, row_id DESC, scraped_at DESC NULLS LAST, update_id DESC
)
