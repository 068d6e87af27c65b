SELECT
    column_name,
    count(*) - count(raw_value) AS missing,
    count(*) FILTER (is_rejected) AS rejected,
    count(cleaned_value) AS kept,
    rejected / nullif(rejected + kept, 0) AS reject_rate
FROM player_cells
GROUP BY column_name
