"""Date expressions that are independent of the session time zone."""

_MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp expression."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}))"
