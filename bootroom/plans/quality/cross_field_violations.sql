WITH checks AS (
    SELECT
        row_id,
        growth + overall_rating != potential AS growth_mismatch,
        overall_rating > potential AS potential_below_overall,
        overall_rating > best_overall AS best_below_overall,
        team_contract_start > team_contract_end AS contract_reversed,
        joined > loan_date_end AS loan_before_joined,
        value > nullif(release_clause, 0) AS clause_below_value
    FROM cleaned(player_rows)
)
SELECT row_id, check_name
FROM checks UNPIVOT (broken FOR check_name IN (COLUMNS(* EXCLUDE (row_id))))
WHERE broken
