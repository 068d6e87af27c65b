"""Rules for unambiguous alternative formats that the built-in profile rejects."""

from dataclasses import dataclass

from bootroom.functions.rules import BoundedInteger, Measure, Rule, matches_trimmed

CENTIMETRES_PER_INCH = "2.54"
KILOGRAMS_PER_POUND = "0.45359237"


def _to_metric_sql(format_ok: str, amount: str, limits: Measure) -> str:
    """Build SQL that range-checks and rounds an exact decimal ``amount`` like the metric rule."""
    return f"if({format_ok} AND {amount} >= {limits.low} AND {amount} <= {limits.high}, float(round({amount}, 2)), NULL)"


@dataclass(frozen=True)
class FeetAndInches(Rule):
    """Convert a height such as ``5'9"`` to centimetres."""

    limits: Measure

    def value(self, cell: str) -> str:
        format_ok = matches_trimmed(cell, r'[0-9]\x27(?:1[01]|0?[0-9])"')
        feet = f"try_cast(substring(trim({cell}), 1, 1) AS INT)"
        inches = (
            f"""try_cast(substring_index(substring(trim({cell}), 3), '"', 1) AS INT)"""
        )
        return _to_metric_sql(
            format_ok, f"({feet} * 12 + {inches}) * {CENTIMETRES_PER_INCH}", self.limits
        )


@dataclass(frozen=True)
class Pounds(Rule):
    """Convert a weight such as ``159lbs`` to kilograms."""

    limits: Measure

    def value(self, cell: str) -> str:
        pounds = f"try_cast(substring_index({cell}, 'lbs', 1) AS INT)"
        return _to_metric_sql(
            matches_trimmed(cell, "[0-9]{1,3}+lbs"),
            f"{pounds} * {KILOGRAMS_PER_POUND}",
            self.limits,
        )


@dataclass(frozen=True)
class BoostedRating(Rule):
    """Extract the base rating from a value with a temporary boost: ``85+2`` becomes 85."""

    base: BoundedInteger

    def value(self, cell: str) -> str:
        base_rating = f"regexp_extract({cell}, '[0-9]++', 0)"
        return f"if({matches_trimmed(cell, '[0-9]++[+-][0-9]++')}, {self.base.value(base_rating)}, NULL)"


@dataclass(frozen=True)
class IsoDate(Rule):
    """Parse a valid ``yyyy-MM-dd`` date with a year of 1000 or later."""

    def value(self, cell: str) -> str:
        return f"if({matches_trimmed(cell, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')}, try_cast({cell} AS DATE), NULL)"
