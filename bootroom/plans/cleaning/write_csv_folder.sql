SELECT sheet_id, nullif(regexp_replace(COLUMNS(* EXCLUDE (sheet_id)), '^[\x00- ]+|[\x00- ]+$', '', 'g'), '')
FROM scout_sheets
