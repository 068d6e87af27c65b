-- The input with every player column cleaned, null if it lacks one, and the two contract dates added.
WITH trimmed AS (
    SELECT COLUMNS(lambda name: name NOT IN ($SOURCE_COLUMNS)), trim(COLUMNS([$SOURCE_COLUMNS]), ' ')
    FROM ((SELECT COLUMNS([$SOURCE_COLUMNS]) FROM player_rows LIMIT 0) UNION ALL BY NAME FROM $input)
),
parsed AS (
    SELECT
        COLUMNS(lambda name: name NOT IN ($SOURCE_COLUMNS) OR name IN ($NAMES)),
        if(regexp_full_match(id, '[0-9]{1,8}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?'), id, NULL) AS id,
        if(regexp_full_match(update_version, '[0-9]{6}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?'), update_version, NULL)
            AS update_version,
        CASE WHEN regexp_full_match(
            COLUMNS([$LINKS]),
            '[Hh][Tt][Tt][Pp][Ss]?://'
            || '([Ll][Oo][Cc][Aa][Ll][Hh][Oo][Ss][Tt]|([0-9]{1,3}\.){3}[0-9]{1,3}'
            || '|(([[:alnum:]]|[[:alnum:]][-[:alnum:]]{0,61}[[:alnum:]])\.)+[[:alpha:]]{2,6}\.?)'
            || '(:[0-9]+)?(/[^\t-\r ]*|\?[^\t-\r ]+)?(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?'
        ) THEN COLUMNS([$LINKS]) END,
        try_cast(regexp_extract("index", '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1) AS INT) AS "index",
        try_cast(regexp_extract(age, '^(1[6-9]|[2-5][0-9]|6[0-5])\r?\n?$', 1) AS INT) AS age,
        try_cast(regexp_extract(COLUMNS([$RATINGS]), '^(100|0?[0-9]?[0-9])\r?\n?$', 1) AS INT),
        try_cast(regexp_extract(COLUMNS([$STAR_SCORES]), '^([0-5])\r?\n?$', 1) AS INT),
        try_cast(regexp_extract(COLUMNS([$TOTALS]), '^([0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1) AS INT),
        if(lower(preferred_foot) IN ('left', 'right'), preferred_foot, NULL) AS preferred_foot,
        if(
            regexp_full_match(lower(best_position), 'gk|st|[lr](b|cb|wb|dm|m|cm|am|w|f|s)|c(b|dm|m|am|f)'),
            best_position, NULL
        ) AS best_position,
        CASE WHEN lower(COLUMNS([$WORK_RATES])) IN ('low', 'medium', 'high') THEN COLUMNS([$WORK_RATES]) END,
        try_strptime(regexp_extract(COLUMNS([$DATES]), '^[A-Za-z]{3} [0-9]{1,2}, [1-9][0-9]{3}$'), '%b %d, %Y')::DATE,
        regexp_replace(team_contract, '[\t-\r "]', '', 'g') AS team_contract,
        regexp_extract(height, '^([0-9.]+)cm\r?\n?$', 1) AS height,
        regexp_extract(weight, '^([0-9.]+)kg\r?\n?$', 1) AS weight,
        regexp_extract(COLUMNS([$AMOUNTS]), '^€([0-9.]+)([KM]?)\r?\n?$', ['number', 'suffix'])
    FROM trimmed
),
scaled AS (
    SELECT * REPLACE (
        try_cast(value.number AS FLOAT)::DOUBLE
            / CASE value.suffix WHEN 'M' THEN 1 WHEN 'K' THEN 1000 ELSE 1000000 END AS value,
        try_cast(release_clause.number AS FLOAT)::DOUBLE
            / CASE release_clause.suffix WHEN 'M' THEN 1 WHEN 'K' THEN 1000 ELSE 1000000 END AS release_clause,
        try_cast(wage.number AS FLOAT)::DOUBLE
            * if(wage.suffix = 'M', 1000, 1) / if(wage.suffix = '', 1000, 1) AS wage,
        if(try_cast(height AS FLOAT) BETWEEN 120 AND 240, try_cast(height AS DECIMAL(9, 2)), NULL)::DOUBLE::FLOAT
            AS height,
        if(try_cast(weight AS FLOAT) BETWEEN 40 AND 115, try_cast(weight AS DECIMAL(9, 2)), NULL)::DOUBLE::FLOAT
            AS weight
    )
    FROM parsed
)
SELECT
    * EXCLUDE (value, wage, release_clause),
    CASE WHEN COLUMNS([$AMOUNTS]) > 3.4028235e38 THEN 'inf'::FLOAT
         ELSE (floor(COLUMNS([$AMOUNTS])::FLOAT::DOUBLE * 100 + 0.5) / 100)::FLOAT END,
    make_date(try_cast(regexp_extract(team_contract, '^([1-9][0-9]{3})~[^~]*$', 1) AS INT), 1, 1)
        AS team_contract_start,
    make_date(try_cast(regexp_extract(team_contract, '^[^~]*~([1-9][0-9]{3})$', 1) AS INT), 1, 1)
        AS team_contract_end
FROM scaled
