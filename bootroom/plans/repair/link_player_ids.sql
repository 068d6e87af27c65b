WITH RECURSIVE looks AS (
    SELECT DISTINCT id, picture_url, lower(nullif(full_name, '')) AS name FROM cleaned(player_rows) WHERE id IS NOT NULL
),
links AS (
    SELECT DISTINCT one.id, other.id AS linked FROM looks AS one JOIN looks AS other USING (picture_url, name)
),
reach AS (
    SELECT DISTINCT id, id AS reached FROM looks
    UNION
    SELECT reach.id, links.linked FROM reach JOIN links ON links.id = reach.reached
)
SELECT id, min(reached) AS person_id, count(*) AS id_count FROM reach GROUP BY id
