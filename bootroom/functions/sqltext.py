"""Helpers for quoting and building Spark SQL expression strings.

Wide projections are built as strings because ``Column`` calls for a whole table add seconds of
Python-to-JVM overhead, whereas ``selectExpr`` sends all the expressions at once.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as an identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_schema(*names: str) -> str:
    """Build a DDL schema with a STRING column for each name."""
    return ", ".join(f"{quoted(name)} STRING" for name in names)


def literal(text: str) -> str:
    """Build a string literal that is unaffected by the session's escaping and variable substitution settings."""
    is_plain = not any(character in text for character in "\\'$")
    return f"'{text}'" if is_plain else f"string(X'{text.encode().hex()}')"


def matches(cell: str, pattern: str) -> str:
    """Build a predicate that checks whether ``cell`` fully matches a Java regex. Alternations must be grouped."""
    anchored = rf"\A{pattern}\z"
    return f"rlike({cell}, {literal(anchored)})"


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the expressions, preserving their order."""
    return f"array({', '.join(expressions)})"


def count_true(conditions: Iterable[str]) -> str:
    """Build an expression that counts the true conditions, treating null as false."""
    flags = array_of(f"({condition}) IS TRUE" for condition in conditions)
    return f"size(array_remove({flags}, false))"


def eval_once(expression: str) -> str:
    """Wrap an expensive expression in a one-row generator so Spark won't inline it into later filters or lambdas."""
    return f"explode(array({expression}))"
