"""Column names of the player statistics export, grouped by category."""

# Maps each group total to the skill columns it should be the sum of.
SKILL_GROUPS = {
    "total_attacking": (
        "crossing",
        "finishing",
        "heading_accuracy",
        "short_passing",
        "volleys",
    ),
    "total_skill": (
        "dribbling",
        "curve",
        "fk_accuracy",
        "long_passing",
        "ball_control",
    ),
    "total_movement": (
        "acceleration",
        "sprint_speed",
        "agility",
        "reactions",
        "balance",
    ),
    "total_power": ("shot_power", "jumping", "stamina", "strength", "long_shots"),
    "total_mentality": (
        "aggression",
        "interceptions",
        "positioning",
        "vision",
        "penalties",
        "composure",
    ),
    "total_defending": ("marking", "standing_tackle", "sliding_tackle"),
    "total_goalkeeping": (
        "gk_diving",
        "gk_handling",
        "gk_kicking",
        "gk_positioning",
        "gk_reflexes",
    ),
}
SKILLS = tuple(skill for skills in SKILL_GROUPS.values() for skill in skills)
SUMMARIES = ("pac", "sho", "pas", "dri", "def_", "phy")
RATINGS = ("overall_rating", "potential", "best_overall", "growth", *SKILLS, *SUMMARIES)

# Maps every total to the columns it should be the sum of.
TOTAL_COMPONENTS = {
    **SKILL_GROUPS,
    "total_stats": tuple(SKILL_GROUPS),
    "base_stats": SUMMARIES,
}
TOTALS = tuple(TOTAL_COMPONENTS)

NAMES = ("full_name", "short_name", "team_name")
LINKS = ("profile_url", "picture_url", "team_profile_url", "team_picture_url")
STAR_SCORES = ("weak_foot", "skill_moves", "international_reputation")
WORK_RATES = ("attacking_work_rate", "defensive_work_rate")
MEASURES = ("height", "weight")
DATES = ("joined", "loan_date_end")
AMOUNTS = ("value", "wage", "release_clause")
NUMBERS = (*RATINGS, *TOTALS, *STAR_SCORES, "age", "index", *MEASURES, *AMOUNTS)

# Composite key that identifies a player at one data version.
SNAPSHOT_KEY = ("id", "update_version")

# All 79 columns, in the order of a full export.
SOURCE_COLUMNS = (
    "index",
    "profile_url",
    "update_version",
    "picture_url",
    "full_name",
    "short_name",
    "age",
    "overall_rating",
    "potential",
    "team_name",
    "team_profile_url",
    "team_picture_url",
    "team_contract",
    "id",
    *MEASURES,
    "preferred_foot",
    "best_overall",
    "best_position",
    "growth",
    *DATES,
    *AMOUNTS,
    *(name for total, skills in SKILL_GROUPS.items() for name in (total, *skills)),
    "total_stats",
    "base_stats",
    "weak_foot",
    "skill_moves",
    *WORK_RATES,
    "international_reputation",
    *SUMMARIES,
)

# Player attributes: all columns except the record identifiers.
ATTRIBUTES = tuple(
    name for name in SOURCE_COLUMNS if name not in (*SNAPSHOT_KEY, "index")
)

# All columns except the ratings and their totals.
DESCRIPTIVE_COLUMNS = tuple(
    name for name in SOURCE_COLUMNS if name not in (*RATINGS, *TOTALS)
)

# Columns included in the update feed.
FEED_COLUMNS = (
    *SNAPSHOT_KEY,
    "short_name",
    "team_name",
    "best_position",
    "age",
    "overall_rating",
    "potential",
    "value",
    "wage",
    "joined",
    "team_contract",
)
