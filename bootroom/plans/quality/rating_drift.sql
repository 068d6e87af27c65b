WITH ratings AS (
    SELECT update_version, column_name, list(rating) FILTER (rating IS NOT NULL) AS seen, count(rating) AS value_count
    FROM (SELECT update_version, COLUMNS([$RATINGS]) FROM player_snapshots)
        UNPIVOT INCLUDE NULLS (rating FOR column_name IN (COLUMNS([$RATINGS])))
    GROUP BY update_version, column_name
),
shares AS (
    SELECT
        * EXCLUDE (seen),
        [len(list_filter(seen, lambda rating: rating <= x)) / value_count FOR x IN range(101)] AS at_most
    FROM ratings
),
pairs AS (
    SELECT *, lag(shares) OVER (PARTITION BY column_name ORDER BY update_version) AS earlier FROM shares
)
SELECT
    update_version, column_name, earlier.update_version AS previous_version,
    value_count, earlier.value_count AS previous_count,
    list_max([abs(at_most[x] - earlier.at_most[x]) FOR x IN range(1, 102)]) AS max_gap
FROM pairs
WHERE earlier IS NOT NULL
