WITH filled AS (
    SELECT
        id, update_version,
        coalesce(
            COLUMNS([$MEASURES, $SUMMARIES]),
            quantile_disc(COLUMNS([$MEASURES, $SUMMARIES]), 0.5) FILTER (best_position IS NOT NULL)
                OVER (PARTITION BY lower(best_position)),
            quantile_disc(COLUMNS([$MEASURES, $SUMMARIES]), 0.5) OVER ()
        ),
        list_count([*COLUMNS([$MEASURES, $SUMMARIES])]) AS known_before
    FROM player_snapshots
)
SELECT
    id, update_version, height, weight, pac, sho, pas, dri, def_, phy,
    (list_count([*COLUMNS([$MEASURES, $SUMMARIES])]) - known_before)::INT AS imputed_count
FROM filled
