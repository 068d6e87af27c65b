WITH renamed AS (SELECT sheet_id, id, "date" AS joined, performance AS pac FROM scout_sheets)
SELECT
    sheet_id, sheet.id, sheet.joined AS seen_on, sheet.pac AS mark,
    player.row_id, player.team_name, player.overall_rating, sheet.pac - player.overall_rating AS rating_gap
FROM cleaned(renamed) AS sheet
LEFT JOIN cleaned(player_rows) AS player
    ON player.id = sheet.id AND make_timestamp(epoch_us(player.scraped_at))::DATE <= sheet.joined
QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY player.scraped_at DESC, player.row_id DESC) = 1
