WITH proposals (names, form, low, high) AS (
    VALUES
        ([$RATINGS], '([0-9]{1,3})', 1, 99),
        ([$STAR_SCORES], '([0-9])', 1, 5),
        (['age'], '([0-9]{2})', 15, 50),
        (['height'], '([0-9.]+)cm', 150, 210),
        (['weight'], '([0-9.]+)kg', 45, 120)
),
texts AS (
    SELECT column_name, raw_value, cleaned_value IS NOT NULL AS was_kept, count(*) AS cells
    FROM player_cells
    GROUP BY ALL
),
judged AS (
    SELECT
        texts.*,
        try_cast(regexp_extract(raw_value, '^ *' || form || '\r?\n? *$', 1) AS FLOAT) AS number,
        coalesce(number BETWEEN low AND high, false) AS is_kept
    FROM texts JOIN (SELECT unnest(names) AS column_name, * FROM proposals) USING (column_name)
)
SELECT
    column_name,
    sum(if(was_kept, cells, 0))::BIGINT AS kept_before,
    sum(if(is_kept, cells, 0))::BIGINT AS kept_after,
    sum(if(is_kept AND NOT was_kept, cells, 0))::BIGINT AS gained,
    sum(if(was_kept AND NOT is_kept, cells, 0))::BIGINT AS lost
FROM judged
GROUP BY column_name
