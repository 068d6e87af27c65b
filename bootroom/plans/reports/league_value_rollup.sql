WITH pages AS (
    SELECT trim(team_name, ' ') AS page_name, country, league
    FROM team_pages
    WHERE page_name != ''
    QUALIFY team_page_id = max(team_page_id) OVER (PARTITION BY page_name)
)
SELECT
    update_version,
    CASE WHEN grouping(country) = 1 THEN 'all' WHEN grouping(league) = 1 THEN 'country' ELSE 'league' END
        AS rollup_level,
    country,
    league,
    count(*) AS player_count,
    count(DISTINCT nullif(team_name, '')) AS team_count,
    sum(value) AS total_value
FROM player_snapshots LEFT JOIN pages ON page_name = team_name
GROUP BY update_version, ROLLUP (country, league)
