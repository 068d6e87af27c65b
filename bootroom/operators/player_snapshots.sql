-- The last delivered cleaned row of each player and version.
SELECT *
FROM cleaned(player_rows)
WHERE id IS NOT NULL AND update_version IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY id, update_version)
