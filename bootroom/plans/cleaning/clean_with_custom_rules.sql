WITH renamed AS (
    SELECT
        sheet_id, id, price AS value, def AS def_, shirt_number,
        try_cast(regexp_extract(pass_accuracy, '^ *([0-9]+(\.[0-9]+)?)% *$', 1) AS DOUBLE) AS percentage
    FROM scout_sheets
)
SELECT
    sheet_id, id, value AS price, def_ AS def,
    nullif(try_cast(regexp_extract(shirt_number, '^ *([0-9]{1,2}) *$', 1) AS INT), 0) AS shirt_number,
    if(percentage <= 100, percentage / 100, NULL) AS pass_accuracy
FROM cleaned(renamed)
