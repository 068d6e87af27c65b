SELECT
    row_id, column_name, id, overall_rating, amount,
    quantile_disc(amount, 0.5) OVER (PARTITION BY column_name, overall_rating) AS peer_median
FROM (SELECT row_id, id, overall_rating, value, wage, release_clause FROM player_snapshots)
    UNPIVOT (amount FOR column_name IN (value, wage, release_clause))
WHERE amount > 0 AND overall_rating IS NOT NULL
QUALIFY amount::DOUBLE NOT BETWEEN peer_median::DOUBLE / 32 AND peer_median::DOUBLE * 32
