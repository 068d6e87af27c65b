WITH numbers AS (SELECT COLUMNS([$NUMBERS])::DOUBLE FROM cleaned(player_rows))
SELECT
    column_name,
    count(number) AS value_count,
    count(*) - count(number) AS null_count,
    count(DISTINCT number) AS distinct_count,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    median(number) AS median_value,
    stddev_samp(number) AS stddev_value
FROM numbers UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
