"""Expressions for timestamps, exchange-local times and time buckets."""

from tickertone.functions.sql import is_in, literal
from tickertone.functions.text import full_match

EXCHANGE_ZONE = "America/New_York"
BUCKET_MINUTES = 30

# Timestamps include milliseconds and a UTC offset, e.g. 2023-10-02T09:31:05.000-0500.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}"


def parse_instant(text: str) -> str:
    """Parse a string in ``TIMESTAMP_FORMAT`` as a timestamp, or return null if invalid."""
    return f"CASE WHEN {full_match(text, _TIMESTAMP_PATTERN)} THEN try_cast({text} AS TIMESTAMP) END"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp in ``TIMESTAMP_FORMAT`` with offset +0000.

    ``to_json`` accepts a time zone, whereas ``date_format`` always uses the session time zone.
    """
    options = f"map('timeZone', 'UTC', 'timestampFormat', {literal(TIMESTAMP_FORMAT)})"
    return f"""nvl2({timestamp}, btrim(to_json(array({timestamp}), {options}), '["]'), NULL)"""


def time_bucket(timestamp: str, minutes: int = BUCKET_MINUTES) -> str:
    """Floor a timestamp to its bucket start, a multiple of ``minutes`` past the hour."""
    if not 1 <= minutes <= 60:
        raise ValueError(f"A bucket lasts 1 to 60 minutes, not {minutes}")
    seconds = f"unix_seconds({timestamp})"
    return f"timestamp_seconds({seconds} - pmod({seconds}, 3600) % {minutes * 60})"


def add_minutes(timestamp: str, minutes: int | str) -> str:
    """Add elapsed minutes to a timestamp, regardless of DST transitions."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({minutes}) * 60000000L)"


def utc_date(timestamp: str) -> str:
    """Return the timestamp's date in UTC."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_week(timestamp: str) -> str:
    """Return the Monday that starts the timestamp's week in UTC."""
    return f"trunc({utc_date(timestamp)}, 'WEEK')"


def account_age_days(created_at: str, as_of: str) -> str:
    """Return the account age in complete 24-hour periods rather than calendar days."""
    return f"((unix_micros({as_of}) - unix_micros({created_at})) div 86400000000)"


def parse_trade_date(text: str) -> str:
    """Parse a yyyyMMdd string, or return null if it isn't a valid eight-digit date."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    is_digits = full_match(text, r"(?!0000)\d{8}")
    return f"CASE WHEN {is_digits} THEN try_cast({iso_date} AS DATE) END"


def parse_hour(text: str) -> str:
    """Parse a two-digit hour from 00 to 23, or return null if invalid."""
    return _parse_two_digits(text, 24)


def parse_minute(text: str) -> str:
    """Parse a two-digit minute from 00 to 59, or return null if invalid."""
    return _parse_two_digits(text, 60)


def bar_timestamp(date: str, hour: str, minute: str, zone: str = EXCHANGE_ZONE) -> str:
    """Build a timestamp from a date, hour and minute in the exchange's time zone.

    Ambiguous times resolve to the earlier timestamp, and times in a DST gap return null.
    DST transitions happen at night, so the gap check is skipped for daytime hours.
    """
    local_ts = (
        f"timestamp_seconds((unix_date({date}) * 1440L + {hour} * 60 + {minute}) * 60)"
    )
    utc_ts = f"to_utc_timestamp({local_ts}, {literal(zone)})"
    is_valid_local_time = f"from_utc_timestamp({utc_ts}, {literal(zone)}) = {local_ts}"
    return f"CASE WHEN ({hour} >= 5 AND {hour} < 22) OR {is_valid_local_time} THEN {utc_ts} END"


def bar_key(symbol: str, time_str: str) -> dict[str, str]:
    """Derive the bar id (e.g. QV0930), hour and minute from a symbol and an HH:mm string.

    The id repeats every day, so it works as a shard key but is not a unique key.
    """
    return {
        "bar_id": f"concat({symbol}, replace({time_str}, ':', ''))",
        "bar_hour": parse_hour(f"substr({time_str}, 1, 2)"),
        "bar_minute": parse_minute(
            f"if(substr({time_str}, 3, 1) = ':', substr({time_str}, 4), NULL)"
        ),
    }


def _parse_two_digits(text: str, limit: int) -> str:
    is_valid = is_in(text, (f"{number:02d}" for number in range(limit)))
    return f"CASE WHEN {is_valid} THEN try_cast({text} AS INT) END"
