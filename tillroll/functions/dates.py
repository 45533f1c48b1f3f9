"""SQL expressions for dates. Days and months use UTC regardless of the session time zone."""

from tillroll.functions.sql import literal, matches
from tillroll.functions.text import WHITE_SPACE

SECONDS_PER_DAY = 86_400

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
_LENIENT_DATE = rf"\A{WHITE_SPACE}*+({_YEAR}-\d\d?-\d\d?(?=[ T])|{_YEAR}(?:-\d\d?){{0,2}}(?={WHITE_SPACE}*+\z))"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return the number of whole intervals of length ``seconds`` between the Unix epoch and the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return (
        f"date_from_unix_date(CAST({time_bucket(timestamp, SECONDS_PER_DAY)} AS INT))"
    )


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'MONTH')"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict YYYY-MM-DD format, returning null if the format or date is invalid."""
    return f"IF({matches(text, _ISO_DATE)}, try_cast({text} AS DATE), NULL)"


def parse_lenient_date(text: str) -> str:
    """Parse a YYYY, YYYY-M or YYYY-M-D date, or return null. Missing parts default to 1 and any time is ignored."""
    return f"try_cast(regexp_extract({text}, {literal(_LENIENT_DATE)}, 1) AS DATE)"
