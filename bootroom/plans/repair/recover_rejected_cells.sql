WITH second AS (
    SELECT
        row_id, height, weight, overall_rating, joined,
        regexp_extract(height, '^ *([0-9])''([0-9]|0[0-9]|10|11)" *$', ['feet', 'inches']) AS imperial,
        (12 * try_cast(imperial['feet'] AS INT) + try_cast(imperial['inches'] AS INT)) * 2.54 AS centimetres,
        try_cast(regexp_extract(weight, '^ *([0-9]{1,3})lbs *$', 1) AS INT) * 0.45359237 AS kilograms,
        try_cast(regexp_extract(overall_rating, '^ *(100|0?[0-9]?[0-9])[+-][0-9]+ *$', 1) AS INT) AS unboosted,
        try_cast(regexp_extract(joined, '^ *([1-9][0-9]{3}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) AS iso_day
    FROM player_rows
),
recovered AS (
    SELECT
        row_id,
        coalesce(height, if(centimetres BETWEEN 120 AND 240, centimetres, NULL)::DOUBLE::FLOAT) AS height,
        coalesce(weight, if(kilograms BETWEEN 40 AND 115, round(kilograms, 2), NULL)::DOUBLE::FLOAT) AS weight,
        coalesce(overall_rating, unboosted) AS overall_rating,
        coalesce(joined, iso_day) AS joined,
        list_count([height, weight, overall_rating, year(joined)]) AS valid_before
    FROM cleaned(second)
)
SELECT
    * EXCLUDE (valid_before),
    (list_count([height, weight, overall_rating, year(joined)]) - valid_before)::INT AS recovered_count
FROM recovered
