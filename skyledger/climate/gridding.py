"""Spatial interpolation of daily station temperatures onto a regular grid."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km, position
from skyledger.functions.time import month_of
from skyledger.operators.lookup import lookup_join
from skyledger.operators.readings import group_by_station_day, temperature_readings
from skyledger.operators.sizing import task_count
from skyledger.operators.spatial import located_stations
from skyledger.storage import stage

# Distances from a station to a cell centre are clamped to this minimum when computing weights.
_MIN_DISTANCE_KM = 1.0
_CELLS_PER_TILE_SIDE = 16


def interpolate_daily_grid(
    readings: DataFrame,
    stations: DataFrame,
    cells_per_degree: int = 4,
    radius_km: float = 50.0,
) -> DataFrame:
    """Interpolate daily temperature per grid cell using inverse distance weighting (power 2).

    Grid rows are indexed from the South Pole and columns from 180 degrees west. Cells with no
    station within ``radius_km`` of their centre are omitted. Elevation is ignored.

    A station's daily means are packed into one row per month and shuffled once per tile in range.
    They are only exploded to individual cells in the task that aggregates that tile and month.
    """
    daily_df = group_by_station_day(temperature_readings(readings)).agg(
        F.avg("temperature_c").alias("mean")
    )
    by_month = daily_df.groupBy("station_id", month_of(F.col("day")).alias("month"))
    monthly_df = stage(
        by_month.agg(F.collect_list(F.struct("day", "mean")).alias("days"))
    )
    tile_coords = [
        F.floor(F.col(name) / _CELLS_PER_TILE_SIDE)
        for name in ("grid_row", "grid_column")
    ]
    tiles_df = (
        _find_cells_within_radius(stations, cells_per_degree, radius_km)
        .groupBy("station_id", F.xxhash64(*tile_coords).alias("tile"))
        .agg(F.collect_list(F.struct("grid_row", "grid_column", "km")).alias("cells"))
    )
    joined_df = lookup_join(
        monthly_df, tiles_df, ["station_id"], "month", "inner", count_in=stations
    )
    (exploded_row_count,) = joined_df.agg(
        F.sum(F.size("days") * F.size("cells"))
    ).first()
    weight = F.pow(F.greatest("km", F.lit(_MIN_DISTANCE_KM)), -2)
    return (
        joined_df.repartition(
            task_count(readings.sparkSession, exploded_row_count), "tile", "month"
        )
        .select("tile", "month", "days", F.inline("cells"))
        .select("*", F.inline("days"))
        .groupBy("tile", "month", "day", "grid_row", "grid_column")
        .agg(
            F.count("*").alias("stations"),
            F.min("km").alias("nearest_km"),
            (F.sum(weight * F.col("mean")) / F.sum(weight)).alias("temperature_c"),
        )
        .drop("tile", "month")
    )


def _find_cells_within_radius(
    stations: DataFrame, cells_per_degree: int, radius_km: float
) -> DataFrame:
    """Precompute each station's distance to cells within ``radius_km``, for reuse across days."""
    lat = F.col("position.latitude")
    lon = F.col("position.longitude")
    radius_rad = radius_km / EARTH_RADIUS_KM
    n_columns = 360 * cells_per_degree
    # Longitude half-width of the search circle. A circle containing a pole spans all longitudes.
    lon_delta = F.degrees(F.asin(math.sin(radius_rad) / F.cos(F.radians(lat))))
    half_width = F.when(
        F.abs(lat) + math.degrees(radius_rad) < 89.999, lon_delta
    ).otherwise(180.0)

    def to_grid_index(degrees):
        return F.floor(degrees * cells_per_degree).cast("int")

    first_row = to_grid_index(lat + 90 - math.degrees(radius_rad))
    first_column = to_grid_index(lon + 180 - half_width)
    row = F.col("grid_row")
    column = F.col("grid_column")
    last_column = F.least(
        to_grid_index(lon + 180 + half_width), first_column + n_columns - 1
    )
    centre = position(
        (row + 0.5) / cells_per_degree - 90, (column + 0.5) / cells_per_degree - 180
    )
    return (
        located_stations(stations)
        .withColumn(
            "grid_row",
            F.explode(
                F.sequence(
                    first_row, to_grid_index(lat + 90 + math.degrees(radius_rad))
                )
            ),
        )
        .filter(row.between(0, 180 * cells_per_degree - 1))
        .withColumn("grid_column", F.explode(F.sequence(first_column, last_column)))
        .withColumn("grid_column", F.pmod(column, F.lit(n_columns)))
        .select(
            "station_id",
            row,
            column,
            distance_km(F.col("position"), centre).alias("km"),
        )
        .filter(F.col("km") <= radius_km)
    )
