WITH offers AS (
    SELECT update_version, id, upper(best_position) AS position_code, overall_rating, value, age
    FROM player_snapshots
    WHERE value > 0 AND age IS NOT NULL AND overall_rating IS NOT NULL AND best_position IS NOT NULL
)
SELECT *
FROM offers AS own
WHERE NOT EXISTS (
    FROM offers AS rival
    WHERE rival.update_version = own.update_version AND rival.position_code = own.position_code
        AND rival.overall_rating >= own.overall_rating AND rival.value <= own.value AND rival.age <= own.age
        AND (rival.overall_rating > own.overall_rating OR rival.value < own.value OR rival.age < own.age)
)
