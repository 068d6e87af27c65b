-- DuckDB counts edits in bytes, so every non-ASCII character of a pair is first given a byte of its own.
WITH names AS (
    SELECT trim(team_name, ' ') AS team_name, count(*) AS row_count
    FROM player_rows
    WHERE trim(team_name, ' ') != ''
    GROUP BY 1
),
pages AS (
    SELECT team_page_id, trim(team_name, ' ') AS page_name FROM team_pages WHERE page_name != ''
),
pairs AS (
    SELECT
        *,
        array_to_string(list_distinct(regexp_extract_all(lower(team_name || page_name), '[^\x00-\x7f]')), '') AS wide,
        levenshtein(
            translate(lower(team_name), wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(lower(page_name), wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        )::INT AS distance
    FROM names JOIN pages ON abs(length(team_name) - length(page_name)) <= 2
),
nearest AS (
    SELECT team_name, team_page_id, page_name, distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY distance, team_page_id DESC) = 1
)
SELECT * FROM names LEFT JOIN nearest USING (team_name)
