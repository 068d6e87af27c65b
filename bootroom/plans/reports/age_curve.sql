SELECT
    upper(best_position) AS position_code, age, count(*) AS row_count, count(DISTINCT id) AS player_count,
    avg(overall_rating) AS mean_rating, avg(potential) AS mean_potential,
    median(value::DOUBLE) FILTER (value > 0) AS median_value
FROM player_snapshots
WHERE age IS NOT NULL AND best_position IS NOT NULL
GROUP BY position_code, age
