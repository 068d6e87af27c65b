WITH published AS (SELECT * EXCLUDE (load_date, scraped_at) FROM player_snapshots)
SELECT * FROM packed(published)
