WITH judged AS (
    SELECT row_id, id, update_version, profile_url, scraped_at::DATE AS day, rejected,
           id IS NOT NULL AND update_version IS NOT NULL AND rejected <= 8 AS accepted
    FROM cleaned(player_rows)
    JOIN (
        SELECT row_id, count(*) FILTER (is_rejected AND column_name NOT IN ($SNAPSHOT_KEY)) AS rejected
        FROM player_cells GROUP BY row_id
    ) USING (row_id)
),
ids AS (
    SELECT profile_url, id AS usual_id FROM judged WHERE accepted GROUP BY profile_url, id
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY profile_url)
),
versions AS (
    SELECT day, update_version AS usual_version FROM judged WHERE accepted GROUP BY day, update_version
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY day)
)
SELECT
    row_id,
    CASE WHEN accepted THEN 'accepted'
         WHEN coalesce(judged.id, usual_id) IS NULL THEN 'no_id'
         WHEN coalesce(judged.update_version, usual_version) IS NULL THEN 'no_version'
         WHEN rejected > 8 THEN 'too_dirty'
         ELSE 'released' END AS status,
    if(status IN ('accepted', 'released'), coalesce(judged.id, usual_id), NULL) AS id,
    if(status IN ('accepted', 'released'), coalesce(judged.update_version, usual_version), NULL) AS update_version
FROM judged LEFT JOIN ids USING (profile_url) LEFT JOIN versions USING (day)
