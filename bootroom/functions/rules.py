"""Cleaning rules that convert a raw string cell to a typed value, or to null if it is invalid.

A rule is an immutable object that generates Spark SQL for a cell expression, so cleaning runs in the
JVM and behaves the same in batch and streaming jobs. Rules never raise on invalid input, regardless
of ANSI mode, and do not depend on the session's time zone or date parser policy.

The patterns use possessive quantifiers. They never backtrack over a run of characters, so matching
takes linear time and constant stack depth regardless of cell length.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from bootroom.functions.sqltext import literal, matches, quoted

_LINE_END = r"\r?+\n?+"
_UNICODE_LINE_END = r"(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?+"
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_SPACE_OR_QUOTE = r'[\s"]++'

# English month abbreviations, in calendar order.
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def matches_trimmed(cell: str, pattern: str) -> str:
    """Build a predicate that checks whether ``cell`` fully matches the pattern, ignoring surrounding spaces."""
    return matches(cell, f" *+{pattern} *+")


def _digit_range_patterns(low: str, high: str) -> list[str]:
    """Return patterns covering the digit strings from ``low`` to ``high``, which must have equal length."""
    tail_len = len(low) - 1
    if low[1:] == "0" * tail_len and high[1:] == "9" * tail_len:
        return [f"[{low[0]}-{high[0]}]" + "[0-9]" * tail_len]
    if low[0] == high[0]:
        return [low[0] + tail for tail in _digit_range_patterns(low[1:], high[1:])]
    split = int(high[0]) if low[1:] == "0" * tail_len else int(low[0]) + 1
    return _digit_range_patterns(
        low, f"{split - 1}{'9' * tail_len}"
    ) + _digit_range_patterns(f"{split}{'0' * tail_len}", high)


class Rule(ABC):
    """Base class for validating and converting a cell. ``cell`` is always a Spark SQL string expression."""

    @abstractmethod
    def value(self, cell: str) -> str:
        """Build SQL for the cleaned value, which is null if the cell is null or invalid."""

    def keeps(self, cell: str) -> str:
        """Build a predicate that checks whether a non-null cell is still non-null after cleaning."""
        return f"isnotnull({self.value(cell)})"

    def well_formed(self, cell: str) -> str:
        """Build a predicate that checks whether a rejected cell has a valid format and is only out of range."""
        return "false"

    def derived(self, cell: str) -> dict[str, str]:
        """Return SQL for any derived columns, keyed by the suffix appended to the source column name."""
        return {}

    def usual_texts(self) -> tuple[str, ...]:
        """Return a short list of valid strings unchanged by cleaning, which audits accept by lookup."""
        return ()

    def __call__(self, name: str) -> Column:
        """Apply the rule to the named column, for use in any DataFrame expression."""
        return expr(self.value(quoted(name)))


class GuardedRule(Rule):
    """A rule that pairs a validation predicate with a conversion that cannot fail on valid input."""

    @abstractmethod
    def keeps(self, cell: str) -> str:
        """Build the validation predicate."""

    def convert(self, cell: str) -> str:
        """Build the conversion expression. By default, this only trims surrounding spaces."""
        return f"trim({cell})"

    def value(self, cell: str) -> str:
        return f"if({self.keeps(cell)}, {self.convert(cell)}, NULL)"


@dataclass(frozen=True)
class Expression(Rule):
    """Apply a custom Spark SQL expression, with ``{cell}`` as the placeholder for the raw string."""

    template: str

    def value(self, cell: str) -> str:
        return f"({self.template.replace('{cell}', cell)})"


@dataclass(frozen=True)
class Trimmed(GuardedRule):
    """Accept any string and trim surrounding spaces, preserving tabs, line breaks and non-breaking spaces."""

    def keeps(self, cell: str) -> str:
        return "true"


@dataclass(frozen=True)
class Matching(GuardedRule):
    """Accept strings that match a Java regex. One trailing line break is allowed and preserved."""

    pattern: str

    def keeps(self, cell: str) -> str:
        return matches_trimmed(cell, f"(?:{self.pattern}){_UNICODE_LINE_END}")


@dataclass(frozen=True)
class OneOf(GuardedRule):
    """Accept a case-insensitive match for any allowed value, preserving the original case."""

    words: tuple[str, ...]

    def keeps(self, cell: str) -> str:
        return f"lower(trim({cell})) IN ({', '.join(literal(word.lower()) for word in self.words)})"


@dataclass(frozen=True)
class ValidateOnly(GuardedRule):
    """Validate with another rule but keep the value as a string: ``007`` stays ``007``."""

    rule: Rule

    def keeps(self, cell: str) -> str:
        return self.rule.keeps(cell)

    def well_formed(self, cell: str) -> str:
        return self.rule.well_formed(cell)


@dataclass(frozen=True)
class BoundedInteger(GuardedRule):
    """Parse ASCII digits as an integer between ``low`` and ``high`` inclusive.

    ``digits`` is the minimum and maximum number of digits. If ``line_end`` is set, one trailing
    line break is ignored.
    """

    low: int
    high: int
    digits: tuple[int, int] = (1, 9)
    line_end: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.digits[0] <= self.digits[1] <= 9:
            raise ValueError(f"digits must be a range within 1 to 9, not {self.digits}")

    def _matches(self, cell: str, number_pattern: str) -> str:
        return matches_trimmed(
            cell, number_pattern + (_LINE_END if self.line_end else "")
        )

    def well_formed(self, cell: str) -> str:
        return self._matches(cell, "[0-9]{%d,%d}+" % self.digits)

    def keeps(self, cell: str) -> str:
        # Encode the bounds in the regex so each cell is parsed only once. Try the most likely width first.
        likely_width = len(str(int(self.low + self.high) // 2))
        alternatives = []
        for width in sorted(
            range(self.digits[0], self.digits[1] + 1),
            key=lambda width: abs(width - likely_width),
        ):
            low = max(math.ceil(self.low), 0)
            high = min(math.floor(self.high), 10**width - 1)
            if low <= high:
                alternatives += _digit_range_patterns(
                    f"{low:0{width}}", f"{high:0{width}}"
                )
        return (
            self._matches(cell, f"(?:{'|'.join(alternatives)})")
            if alternatives
            else "false"
        )

    def convert(self, cell: str) -> str:
        return f"try_cast({cell} AS INT)"

    def usual_texts(self) -> tuple[str, ...]:
        candidates = (
            str(number) for number in range(1000) if self.low <= number <= self.high
        )
        return tuple(
            text for text in candidates if self.digits[0] <= len(text) <= self.digits[1]
        )


@dataclass(frozen=True)
class IntegerPart(Rule):
    """Truncate a decimal number to a 32-bit integer, or null on overflow: ``12.7`` becomes 12.

    Trailing whitespace is ignored. If ``signed`` is set, leading whitespace is also ignored and a
    sign is allowed; otherwise the string must start with a digit.
    """

    signed: bool = False

    def well_formed(self, cell: str) -> str:
        prefix_pattern = r"\s*+[+-]?+" if self.signed else " *+"
        return matches(cell, prefix_pattern + r"[0-9]++(?:\.[0-9]*+)?+\s*+")

    def value(self, cell: str) -> str:
        return f"if({self.well_formed(cell)}, try_cast(substring_index({cell}, '.', 1) AS INT), NULL)"


@dataclass(frozen=True)
class Measure(GuardedRule):
    """Parse a number with a unit suffix as a float from ``low`` to ``high``, rounded to 2 decimal places.

    Bounds are checked before rounding. Half-up rounding applies to the exact decimal, not the float.
    """

    unit: str
    low: float
    high: float

    def _number(self, cell: str) -> str:
        return f"substring_index({cell}, {literal(self.unit)}, 1)"

    def well_formed(self, cell: str) -> str:
        return matches_trimmed(cell, rf"{_DECIMAL}\Q{self.unit}\E{_LINE_END}")

    def keeps(self, cell: str) -> str:
        number = f"try_cast({self._number(cell)} AS FLOAT)"
        in_range = f"{number} >= float({self.low}) AND {number} <= float({self.high})"
        # With a plain AND, Spark would evaluate the repeated cast first, and each failed cast costs an exception.
        return f"(CASE WHEN {self.well_formed(cell)} THEN {in_range} WHEN isnotnull({cell}) THEN false END)"

    def convert(self, cell: str) -> str:
        return f"float(try_cast({self._number(cell)} AS DECIMAL(38, 2)))"


@dataclass(frozen=True)
class Euros(GuardedRule):
    """Convert ``€500``, ``€285K`` or ``€67.5M`` to thousands (unit ``K``) or millions (``M``).

    The amount is cast to a 32-bit float before rounding to 2 decimal places, so ``€285K`` is 0.28 million.
    """

    unit: str = "K"

    def __post_init__(self) -> None:
        if self.unit not in ("K", "M"):
            raise ValueError(f"unit must be 'K' or 'M', not {self.unit!r}")

    def keeps(self, cell: str) -> str:
        return matches_trimmed(cell, f"€{_DECIMAL}[KM]?+{_LINE_END}")

    def convert(self, cell: str) -> str:
        number = f"double(try_cast(regexp_extract({cell}, '[0-9.]+', 0) AS FLOAT))"
        is_thousands = f"contains({cell}, 'K')"
        is_millions = f"contains({cell}, 'M')"
        if self.unit == "K":
            scaled = f"{number} * if({is_millions}, 1e3, 1e0) / if({is_thousands} OR {is_millions}, 1e0, 1e3)"
        else:
            scaled = f"{number} / if({is_millions}, 1e0, if({is_thousands}, 1e3, 1e6))"
        return f"round(float({scaled}), 2)"


@dataclass(frozen=True)
class Percentage(GuardedRule):
    """Convert a percentage from ``0%`` to ``100%`` to a fraction from 0 to 1. Decimals are allowed."""

    def keeps(self, cell: str) -> str:
        return matches_trimmed(
            cell, r"(?=[0-9])0*+(?:100(?:\.0++)?+|[0-9]{0,2}+(?:\.[0-9]++)?+)%"
        )

    def convert(self, cell: str) -> str:
        return f"try_cast(substring_index({cell}, '%', 1) AS DOUBLE) / 100"


@dataclass(frozen=True)
class EnglishDate(Rule):
    """Parse a valid date formatted like ``Jul 1, 2004``, with a year from 1000 to 9999."""

    def value(self, cell: str) -> str:
        format_ok = matches_trimmed(cell, "[A-Za-z]{3} [0-9]{1,2}+, [1-9][0-9]{3}")
        year = f"substring(trim({cell}), -4)"
        month = f"find_in_set(lower(substring(trim({cell}), 1, 3)), '{_MONTHS}')"
        day = f"substring_index(substring(trim({cell}), 5), ',', 1)"
        return f"if({format_ok}, try_cast(concat({year}, '-', {month}, '-', {day}) AS DATE), NULL)"


@dataclass(frozen=True)
class YearSpan(Trimmed):
    """Remove all whitespace and double quotes from a year range such as ``2019 ~ 2023``.

    If the value contains exactly one ``~``, each side that is a four-digit year produces 1 January
    of that year in a derived ``_start`` or ``_end`` column.
    """

    def convert(self, cell: str) -> str:
        return f"regexp_replace({cell}, {literal(_SPACE_OR_QUOTE)}, '')"

    def derived(self, cell: str) -> dict[str, str]:
        span = self.convert(cell)

        def year_to_date(pattern: str, position: int) -> str:
            return f"if({matches(span, pattern)}, try_cast(substring({span}, {position}, 4) AS DATE), NULL)"

        return {
            "_start": year_to_date("[1-9][0-9]{3}~[^~]*+", 1),
            "_end": year_to_date("[^~]*+~[1-9][0-9]{3}", -4),
        }
