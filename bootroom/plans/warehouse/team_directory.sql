WITH counted AS (
    SELECT
        *,
        count(team_profile_url) OVER (PARTITION BY team_name, team_profile_url) AS profile_votes,
        count(team_picture_url) OVER (PARTITION BY team_name, team_picture_url) AS picture_votes
    FROM cleaned(player_rows)
    WHERE team_name != ''
)
SELECT
    team_name,
    first(team_profile_url ORDER BY profile_votes DESC, team_profile_url) AS team_profile_url,
    first(team_picture_url ORDER BY picture_votes DESC, team_picture_url) AS team_picture_url,
    min(update_version) AS first_version,
    max(update_version) AS last_version,
    count(DISTINCT id) AS player_count,
    count(*) AS row_count
FROM counted
GROUP BY team_name
