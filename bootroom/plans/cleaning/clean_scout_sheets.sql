WITH renamed AS (
    SELECT
        sheet, id, team_contract, "trim" AS full_name, url AS profile_url, "date" AS joined, performance AS pac,
        price AS wage, stars AS weak_foot, work_rate AS attacking_work_rate
    FROM scout_sheets AS sheet
)
SELECT
    sheet.sheet_id, id, full_name AS "trim", profile_url AS url, joined AS "date",
    if(pac IS NULL, NULL, trim(sheet.performance, ' ')) AS performance,
    if(regexp_matches(sheet.total_performance, '^ *[0-9]'), trim(sheet.total_performance, ' '), NULL)
        AS total_performance,
    wage AS price,
    if(weak_foot IS NULL, NULL, trim(sheet.stars, ' ')) AS stars,
    attacking_work_rate AS work_rate, team_contract_end, team_contract,
    sheet.def, sheet.shirt_number, sheet.pass_accuracy, sheet.remarks, team_contract_start
FROM cleaned(renamed)
