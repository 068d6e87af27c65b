WITH copied AS (SELECT message, wage FROM player_updates AS message)
SELECT message.* REPLACE (wage AS wage)
FROM cleaned(copied)
