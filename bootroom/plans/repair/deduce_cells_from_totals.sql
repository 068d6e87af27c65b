WITH RECURSIVE equations(total, parts) AS (
    VALUES ('total_attacking', [$SKILLS][1:5]), ('total_skill', [$SKILLS][6:10]), ('total_movement', [$SKILLS][11:15]),
           ('total_power', [$SKILLS][16:20]), ('total_mentality', [$SKILLS][21:26]),
           ('total_defending', [$SKILLS][27:29]), ('total_goalkeeping', [$SKILLS][30:34]),
           ('total_stats', [$SKILL_GROUPS]), ('base_stats', [$SUMMARIES])
),
members AS (
    SELECT total, column_name, if(column_name = total, -1, 1) AS sign
    FROM (SELECT total, unnest([total] || parts) AS column_name FROM equations)
),
given AS (
    SELECT row_id, column_name, cleaned_value::BIGINT AS known
    FROM player_cells WHERE column_name IN ($TOTALS, $SKILLS, $SUMMARIES)
),
steps AS (
    SELECT 0 AS step, * FROM given
    UNION ALL
    SELECT step + 1, row_id, column_name,
           coalesce(known, if(min(proposal) = max(proposal)
                              AND min(proposal) BETWEEN 0 AND if(column_name IN ($TOTALS), 2147483647, 100),
                              min(proposal), NULL))::BIGINT
    FROM (
        SELECT *, if(count(*) OVER equation - count(known) OVER equation = 1,
                     -sign * sum(sign * known) OVER equation, NULL) AS proposal
        FROM steps JOIN members USING (column_name)
        WHERE step < 9
        WINDOW equation AS (PARTITION BY row_id, total)
    )
    GROUP BY step, row_id, column_name, known
)
SELECT row_id, column_name, steps.known::INT AS deduced_value
FROM steps JOIN given USING (row_id, column_name)
WHERE step = 9 AND given.known IS NULL AND steps.known IS NOT NULL
