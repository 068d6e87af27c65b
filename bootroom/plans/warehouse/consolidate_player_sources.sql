WITH file_records AS (
    PIVOT delivered_cells ON column_name IN ($SOURCE_COLUMNS) USING any_value(cell) GROUP BY file_id, record_no
),
offers AS (
    SELECT DISTINCT *, 1 AS source, scraped_at AS moment, update_id AS number FROM player_updates
    UNION ALL BY NAME
    SELECT *, 2 AS source, row_id AS number FROM player_rows
    UNION ALL BY NAME
    SELECT file_records.*, 3 AS source, landed_at AS moment, file_id AS number
    FROM file_records JOIN player_files USING (file_id)
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY source, moment DESC NULLS LAST, number DESC, record_no DESC) AS place
    FROM cleaned(offers)
    WHERE id IS NOT NULL AND update_version IS NOT NULL
),
suppliers AS (
    SELECT id, update_version, min(if(COLUMNS([$ATTRIBUTES])::VARCHAR != '', source, NULL))
    FROM ranked GROUP BY id, update_version
),
counts AS (
    SELECT id, update_version, [*COLUMNS([$ATTRIBUTES])] AS sources FROM suppliers
),
combined AS (
    SELECT
        id, update_version,
        arg_min(COLUMNS([$ATTRIBUTES]), if(COLUMNS([$ATTRIBUTES])::VARCHAR != '', place, NULL)),
        first(team_contract_start ORDER BY place) FILTER (team_contract != '') AS team_contract_start,
        first(team_contract_end ORDER BY place) FILTER (team_contract != '') AS team_contract_end,
        count(*) AS record_count
    FROM ranked GROUP BY id, update_version
)
SELECT
    * EXCLUDE (sources),
    len([source FOR source IN sources IF source = 1])::INT AS from_updates,
    len([source FOR source IN sources IF source = 2])::INT AS from_rows,
    len([source FOR source IN sources IF source = 3])::INT AS from_files
FROM packed(combined) JOIN counts USING (id, update_version)
