WITH ratings AS (
    FROM (SELECT row_id, COLUMNS([$SKILLS, 'overall_rating']) FROM player_snapshots)
        UNPIVOT INCLUDE NULLS (rating FOR name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(a.rating + b.rating) AS pair_count,
    nullif(corr(a.rating, b.rating), 'nan'::DOUBLE) AS correlation
FROM ratings AS a JOIN ratings AS b ON a.row_id = b.row_id AND a.name < b.name
GROUP BY a.name, b.name
