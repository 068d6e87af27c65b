WITH trials AS (
    SELECT
        column_name, cell, cell AS profile_url, cell AS joined, cell AS wage, cell AS attacking_work_rate,
        cell AS weak_foot, cell AS pac, cell AS total_stats
    FROM delivered_headers LEFT JOIN delivered_cells USING (file_id, field_no, column_name)
    WHERE column_name NOT IN ruled_names
),
tried AS (
    SELECT
        column_name,
        count(cell) AS cell_count,
        [
            count(profile_url), count(joined), count(wage), count(attacking_work_rate),
            count(weak_foot), count(pac), count(total_stats), count(cell)
        ] AS kept
    FROM cleaned(trials)
    GROUP BY column_name
),
chosen AS (
    SELECT *, list_position([cell_count > 0 AND 5 * cells >= 4 * cell_count FOR cells IN kept], true) AS choice
    FROM tried
)
SELECT
    column_name,
    cell_count,
    ['url', 'date', 'money', 'work_rate', 'stars', 'rating', 'total', 'trim'][choice] AS suggested_rule,
    coalesce(kept[choice], 0) AS kept_count
FROM chosen
