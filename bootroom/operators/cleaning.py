"""Apply a profile's cleaning rules in a single projection, without shuffling or dropping rows."""

import logging
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from bootroom.functions.profile import PLAYER_PROFILE, Profile
from bootroom.functions.sqltext import quoted

logger = logging.getLogger(__name__)


def columns_without_rule(
    names: Iterable[str], profile: Profile = PLAYER_PROFILE
) -> list[str]:
    """Return the column names that have no rule in the profile. Matching is exact and case-sensitive."""
    return [name for name in names if name not in profile]


def warn_columns_without_rules(
    names: Iterable[str], profile: Profile = PLAYER_PROFILE
) -> None:
    """Log a single warning listing the columns without a rule, if there are any."""
    if unknown_cols := columns_without_rule(names, profile):
        logger.warning("No cleaning rule for these columns: %s", unknown_cols)


def clean_table(df: DataFrame, profile: Profile = PLAYER_PROFILE) -> DataFrame:
    """Clean each column using the rule for its name; invalid values become null.

    Column order is preserved. Columns without a rule pass through unchanged and are logged in a single
    warning. A derived column replaces an input column of the same name, and is otherwise appended.
    """
    warn_columns_without_rules(df.columns, profile)
    return _apply_rules(df, profile, df.columns)


def clean_column(
    df: DataFrame, name: str, profile: Profile = PLAYER_PROFILE
) -> DataFrame:
    """Clean only the named column. If it has no rule, log a warning and return the input unchanged."""
    if name not in profile:
        warn_columns_without_rules([name], profile)
        return df
    if name not in df.columns:
        raise ValueError(f"The table has no column {name!r}")
    return _apply_rules(df, profile, [name])


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns unchanged. Names are taken literally, so ``a.b`` is not a struct field."""
    return df.selectExpr(*map(quoted, names))


def select_cleaned(
    df: DataFrame, *names: str, profile: Profile = PLAYER_PROFILE
) -> DataFrame:
    """Select the named columns, clean those that have a rule, and add their derived columns."""
    return _apply_rules(select_columns(df, *names), profile, names)


def _apply_rules(
    df: DataFrame, profile: Profile, columns: Collection[str]
) -> DataFrame:
    cols_to_clean = [name for name in columns if name in profile]
    exprs, derived_exprs = [], {}
    for field in df.schema:
        name, quoted_name = field.name, quoted(field.name)
        if name in cols_to_clean:
            string_expr = (
                quoted_name
                if field.dataType == StringType()
                else f"string({quoted_name})"
            )
            for suffix, expr in profile[name].derived(string_expr).items():
                derived_exprs[(name + suffix).lower()] = (
                    f"{expr} AS {quoted(name + suffix)}"
                )
            exprs.append(f"{profile[name].value(string_expr)} AS {quoted_name}")
        else:
            exprs.append(quoted_name)
    # Spark resolves names case-insensitively, so a derived column replaces a same-named column regardless of case.
    select_exprs = [
        derived_exprs.pop(name.lower(), expr) for name, expr in zip(df.columns, exprs)
    ]
    return df.selectExpr(*select_exprs, *derived_exprs.values())
