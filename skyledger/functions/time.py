"""Station timestamp parsing and UTC calendar functions.

An *instant* is a ``timestamp_ntz`` that holds UTC. Nothing here depends on the session time zone.
"""

import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.values import token_to_null

# A date and a time of day, then optional milliseconds and an optional offset of up to 18 hours.
_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{3})?"
_ZONE_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00)"
_TIMESTAMP_PATTERN = rf"^ *{_DATETIME_PATTERN}(?: ?(?:{_ZONE_PATTERN}))? *\z"
_LENGTHS_WITHOUT_ZONE = (len("yyyy-MM-dd HH:mm:ss"), len("yyyy-MM-dd HH:mm:ss.SSS"))

# Nearly all stations use this format. Its parser is strict, and twice as fast as the fallback.
_DEFAULT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS Z"
_DEFAULT_FORMAT_LENGTH = len("2023-07-09 14:00:00.000 +0200")

_ZONE_LETTERS = "VzOXxZ"

EPOCH = date(1970, 1, 1)


def parse_utc(text: Column) -> Column:
    """Parse ``text`` as a zoned timestamp, defaulting to UTC. Invalid input returns null."""
    use_fast_path = (F.octet_length(text) == _DEFAULT_FORMAT_LENGTH) & (text >= "0001")
    trimmed = F.trim(text)
    is_naive = F.length(trimmed).isin(*_LENGTHS_WITHOUT_ZONE)
    zoned_text = F.when(is_naive, F.concat(trimmed, F.lit("Z"))).otherwise(trimmed)
    return F.coalesce(
        F.when(use_fast_path, F.try_to_timestamp(text, F.lit(_DEFAULT_FORMAT))),
        F.when(text.rlike(_TIMESTAMP_PATTERN), zoned_text.try_cast("timestamp_ltz")),
    )


def drop_zone(timestamp: Column) -> Column:
    """Convert a zoned timestamp to an instant."""
    return instant_literal(EPOCH) + F.unix_micros(timestamp) * F.lit(
        timedelta(microseconds=1)
    )


def add_zone(instant: Column) -> Column:
    """Convert an instant to a zoned timestamp, as required for watermarks."""
    return F.timestamp_micros(epoch_micros(instant))


def parse_instant(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``text`` as an instant, returning null on failure.

    ``formats`` are Spark datetime patterns that override the default. The first match is used.
    """
    if formats:
        return F.coalesce(*[parse_instant_as(text, pattern) for pattern in formats])
    return drop_zone(parse_utc(text))


def parse_instant_as(text: Column, pattern: str) -> Column:
    """Parse trimmed ``text`` as an instant, returning null unless it fully matches ``pattern``."""
    text = F.trim(text)
    if not set(re.sub("'[^']*'", "", pattern)) & set(_ZONE_LETTERS):
        text = F.concat(text, F.lit(" Z"))
        pattern = f"{pattern} X"
    instant = drop_zone(F.try_to_timestamp(text, F.lit(pattern)))
    return F.when(F.year(instant).between(1, 9999), instant)


def is_malformed(text: Column, instant: Column) -> Column:
    """Check whether ``text`` is present but failed to parse. Missing values are not malformed."""
    return instant.isNull() & token_to_null(text).isNotNull()


def parse_instant_strict(text: Column, formats: Sequence[str] = ()) -> Column:
    """Like ``parse_instant``, but a malformed timestamp fails the query."""
    instant = parse_instant(text, formats)
    error = F.raise_error(F.concat(F.lit("Malformed time: "), text))
    return F.when(is_malformed(text, instant), error).otherwise(instant)


def local_clock(text: Column) -> Column:
    """Parse the station's local wall-clock time. Assumes ``text`` parses to a valid instant."""
    return F.trim(text).try_cast("timestamp_ntz")


def instant_literal(value: date) -> Column:
    """Create an instant literal from a date or naive datetime, interpreted as UTC."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    return _exact_seconds(end - start).cast("double")


def epoch_micros(instant: Column) -> Column:
    return (_exact_seconds(instant - instant_literal(EPOCH)) * 1_000_000).cast("bigint")


def epoch_hour(instant: Column) -> Column:
    """Return the hours from the Unix epoch to ``instant``, rounded down."""
    return epoch_day(instant) * 24 + F.hour(instant)


def epoch_day(instant: Column) -> Column:
    return F.unix_date(day_of(instant))


def day_of(instant: Column) -> Column:
    return instant.cast("date")


def month_of(instant: Column) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than the month label."""
    return F.trunc(day_of(instant), "month")


def month_label(instant: Column) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.date_format(day_of(instant), "yyyy-MM")


def _exact_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18, 6)")
