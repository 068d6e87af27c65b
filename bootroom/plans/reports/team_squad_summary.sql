SELECT
    update_version, team_name, count(*) AS player_count, count(loan_date_end) AS loan_count,
    avg(age) AS mean_age, avg(overall_rating) AS mean_rating, sum(value) AS total_value, sum(wage) AS total_wage
FROM player_snapshots
WHERE team_name != ''
GROUP BY update_version, team_name
