SELECT team_page_id, team_name, team_profile_url, team_picture_url, country, league
FROM cleaned(team_pages)
