"""Wind strength and direction classification."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import WIND_CLASSES

SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def wind_strength(speed: Column, classes: Mapping[str, float] = WIND_CLASSES) -> Column:
    """Return the first class whose upper bound is at least ``speed``; null for a missing speed."""
    return F.coalesce(
        *[F.when(speed <= bound, label) for label, bound in classes.items()]
    )


def wind_sector(bearing: Column) -> Column:
    """Map a bearing to its compass sector (lower bound inclusive); ``unknown`` outside 0 to 360."""
    width = 360 / len(SECTORS)
    sector = F.coalesce(
        *[
            F.when(bearing < (index + 0.5) * width, name)
            for index, name in enumerate(SECTORS)
        ],
        F.lit(SECTORS[0]),
    )
    return F.when(bearing.between(0, 360), sector).otherwise("unknown")
