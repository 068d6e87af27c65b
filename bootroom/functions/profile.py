"""The built-in profile, which maps each player statistics column to its cleaning rule."""

from collections.abc import Mapping
from dataclasses import replace
from types import MappingProxyType

from bootroom import columns
from bootroom.functions.rules import (
    ValidateOnly,
    BoundedInteger,
    EnglishDate,
    Euros,
    Matching,
    Measure,
    OneOf,
    Rule,
    Trimmed,
    IntegerPart,
    YearSpan,
)

Profile = Mapping[str, Rule]

# The 27 position codes, grouped by line on the pitch.
POSITIONS_BY_LINE = {
    "goal": ("GK",),
    "defence": ("LB", "LCB", "CB", "RCB", "RB", "LWB", "RWB"),
    "midfield": (
        "LDM",
        "CDM",
        "RDM",
        "LM",
        "LCM",
        "CM",
        "RCM",
        "RM",
        "LAM",
        "CAM",
        "RAM",
    ),
    "attack": ("LW", "LF", "CF", "RF", "RW", "LS", "ST", "RS"),
}
POSITIONS = tuple(code for codes in POSITIONS_BY_LINE.values() for code in codes)

# The lookahead requires more of the hostname after the dot, so a label never consumes the top-level domain.
_LABEL = r"(?!-)[a-z0-9-]{1,63}+(?<!-)\.(?=[a-z0-9])"
_DOMAIN = rf"(?:{_LABEL})++[a-z]{{2,6}}+\.?+"
_ADDRESS = r"[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}"
_LINK = (
    rf"(?i:https?://(?:{_DOMAIN}|{_ADDRESS}|localhost))(?::[0-9]++)?+(?:/\S*+|\?\S++)?+"
)

TEXT = Trimmed()
LINK = Matching(_LINK)
DATE = EnglishDate()
RATING = BoundedInteger(0, 100, digits=(1, 3))
STARS = BoundedInteger(0, 5, digits=(1, 1))
TOTAL = IntegerPart()
THOUSANDS = Euros("K")
MILLIONS = Euros("M")
WORK_RATE = OneOf(("low", "medium", "high"))

PLAYER_PROFILE: Profile = MappingProxyType(
    {
        "id": Matching("[0-9]{1,8}+"),
        "update_version": Matching("[0-9]{6}"),
        "index": IntegerPart(signed=True),
        "age": BoundedInteger(16, 65, digits=(2, 2)),
        "height": Measure("cm", 120, 240),
        "weight": Measure("kg", 40, 115),
        "preferred_foot": OneOf(("left", "right")),
        "best_position": OneOf(POSITIONS),
        "team_contract": YearSpan(),
        "value": MILLIONS,
        "wage": THOUSANDS,
        "release_clause": MILLIONS,
        **dict.fromkeys(columns.NAMES, TEXT),
        **dict.fromkeys(columns.LINKS, LINK),
        **dict.fromkeys(columns.DATES, DATE),
        **dict.fromkeys(columns.RATINGS, RATING),
        **dict.fromkeys(columns.TOTALS, TOTAL),
        **dict.fromkeys(columns.STAR_SCORES, STARS),
        **dict.fromkeys(columns.WORK_RATES, WORK_RATE),
        # Manually created files can select a rule by using one of these generic column names.
        "trim": TEXT,
        "url": LINK,
        "performance": ValidateOnly(RATING),
        "total_performance": Matching("[0-9](?s:.*+)"),
        "date": DATE,
        "price": THOUSANDS,
        "stars": ValidateOnly(STARS),
        "work_rate": WORK_RATE,
    }
)


def with_rules(rules: Profile, base: Profile = PLAYER_PROFILE) -> Profile:
    """Return a new profile in which ``rules`` extend or override those in ``base``."""
    return MappingProxyType({**base, **rules})


def with_limits(
    limits: Mapping[str, tuple[float, float]], base: Profile = PLAYER_PROFILE
) -> Profile:
    """Return a new profile that overrides the given columns' inclusive bounds but keeps their formats."""
    unsupported_columns = [
        name
        for name in limits
        if not isinstance(base.get(name), (BoundedInteger, Measure))
    ]
    if unsupported_columns:
        raise ValueError(
            f"These columns have no rule with limits: {unsupported_columns}"
        )
    return with_rules(
        {
            name: replace(base[name], low=low, high=high)
            for name, (low, high) in limits.items()
        },
        base,
    )
