SELECT row_id, joined, loan_date_end
FROM cleaned(player_rows)
