-- Every record of every delivered file with its cells; record 0 is the header.
WITH files AS (
    SELECT file_id, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+') AS records
    FROM player_files
),
records AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record FROM files
)
SELECT
    *,
    [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS cells
FROM records
