"""Column expressions for handling missing, implausible and malformed values."""

import json
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import HUMIDITY_LIMITS, MISSING_TOKENS, TEMPERATURE_LIMITS

INTEGER_PATTERN = r"^[+-]?\d++\z"
DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def column_named(name: str) -> Column:
    """Reference a column by its exact name. ``F.col`` would treat a dot as nested field access."""
    return F.col(f"`{name.replace('`', '``')}`")


def array_literal(values: Sequence, element_type: str = "string") -> Column:
    """Create an array literal, sent to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), F.lit(f"array<{element_type}>"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark propagates NaN through sums and sorts it above all numbers."""
    return F.nanvl(value, F.lit(None).cast("double"))


def token_to_null(text: Column) -> Column:
    """Replace missing-value tokens such as ``null`` or ``N/A`` with null."""
    return F.when(~F.array_contains(array_literal(MISSING_TOKENS), text), text)


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) <= sys.float_info.max


def is_out_of_range(value: Column, low: float, high: float) -> Column:
    """Check whether ``value`` is outside ``[low, high]``. Null and NaN return false."""
    return F.coalesce(~nan_to_null(value).between(low, high), F.lit(False))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null values stay null; null bounds are ignored."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def is_plausible(measure: str, value: Column) -> Column:
    """Check whether a non-missing value is within the valid range for ``measure``."""
    match measure:
        case "temperature_c":
            return value.between(*TEMPERATURE_LIMITS)
        case "humidity":
            return value.between(*HUMIDITY_LIMITS)
        case "wind_speed_kmh":
            return value >= 0
        case "pressure_millibars":
            return value > 0
        case _:
            return F.lit(True)


def valid_value(measure: str) -> Column:
    """Return the ``measure`` column with NaN and implausible values replaced by null."""
    value = nan_to_null(F.col(measure))
    return F.when(is_plausible(measure, value), value)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, or null if invalid. A plain cast accepts ``inf`` and ``1d``."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, or null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
