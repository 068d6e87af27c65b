WITH sums AS (
    SELECT row_id, unnest([
        {total_name: 'total_attacking', stated: total_attacking,
         computed: (crossing + finishing + heading_accuracy + short_passing + volleys)::BIGINT},
        ('total_skill', total_skill, dribbling + curve + fk_accuracy + long_passing + ball_control),
        ('total_movement', total_movement, acceleration + sprint_speed + agility + reactions + balance),
        ('total_power', total_power, shot_power + jumping + stamina + strength + long_shots),
        ('total_mentality', total_mentality,
         aggression + interceptions + positioning + vision + penalties + composure),
        ('total_defending', total_defending, marking + standing_tackle + sliding_tackle),
        ('total_goalkeeping', total_goalkeeping, gk_diving + gk_handling + gk_kicking + gk_positioning + gk_reflexes),
        ('total_stats', total_stats,
         total_attacking::BIGINT + total_skill + total_movement + total_power + total_mentality + total_defending
         + total_goalkeeping),
        ('base_stats', base_stats, pac + sho + pas + dri + def_ + phy)
    ], recursive := true)
    FROM cleaned(player_rows)
)
SELECT * FROM sums WHERE stated != computed
