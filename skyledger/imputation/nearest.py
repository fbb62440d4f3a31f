"""Temperature imputation from the nearest station with a measurement at the same instant."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_km, grid_cell
from skyledger.operators.lookup import lookup_join
from skyledger.operators.readings import READING_KEY, valid_readings
from skyledger.operators.spatial import located_stations, with_cells_between
from skyledger.storage import checkpoint, stage

# With more stations than this in one grid cell, the search starts on a finer grid.
MAX_STATIONS_PER_CELL = 64
_RADIUS_STEP = 4
_SMALLEST_RADIUS_KM = 1e-4


def fill_from_nearest(
    readings: DataFrame, stations: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Find the nearest donor in the radius for each geolocated reading with no valid temperature.

    Distance ties are broken by the lowest ``station_id``. Recipients are joined to donors on
    instant and grid cell. When stations are dense, the search starts with a small radius and
    expands only for unmatched readings, to avoid comparing each one with every nearby station.
    """
    locations = checkpoint(located_stations(stations))
    current = stage(valid_readings(readings).select(*READING_KEY, "temperature_c"))
    joined = lookup_join(
        current, locations, ["station_id"], spread_by="instant", how="inner"
    )
    has_value = F.col("temperature_c").isNotNull()
    unmatched = joined.filter(~has_value).drop("temperature_c")
    donors = joined.filter(has_value)

    radii = [radius_km]
    if _has_dense_cells(locations, radius_km):
        donors = stage(_deduplicate_donors_by_location(donors))
        positions = checkpoint(locations.select("position").distinct())
        while radii[0] > _SMALLEST_RADIUS_KM and _has_dense_cells(positions, radii[0]):
            radii.insert(0, radii[0] / _RADIUS_STEP)

    results = []
    for radius in radii[:-1]:
        results.append(checkpoint(_find_nearest_donors(unmatched, donors, radius)))
        unmatched = checkpoint(unmatched.join(results[-1], READING_KEY, "left_anti"))
    final_matches = _find_nearest_donors(unmatched, donors, radius_km)
    results.append(
        unmatched.select(READING_KEY).join(final_matches, READING_KEY, "left")
    )
    return reduce(DataFrame.unionByName, results)


def _has_dense_cells(points: DataFrame, radius_km: float) -> bool:
    cell_counts = points.groupBy(grid_cell(F.col("position"), 2 * radius_km)).count()
    return not cell_counts.filter(F.col("count") > MAX_STATIONS_PER_CELL).isEmpty()


def _deduplicate_donors_by_location(donors: DataFrame) -> DataFrame:
    """Keep the lowest ``station_id`` per instant and position, as it always wins the tie-break."""
    return donors.groupBy("instant", "position").agg(
        F.min("station_id").alias("station_id"),
        F.min_by("temperature_c", "station_id").alias("temperature_c"),
    )


def _find_nearest_donors(
    recipients: DataFrame, donors: DataFrame, radius_km: float
) -> DataFrame:
    position = F.col("position")
    cell_size_km = 2 * radius_km
    candidates = donors.select(
        "instant",
        grid_cell(position, cell_size_km).alias("cell"),
        position.alias("donor_position"),
        F.col("station_id").alias("donor_station_id"),
        "temperature_c",
    )
    return (
        with_cells_between(recipients, position, position, radius_km, cell_size_km)
        .join(candidates, ["instant", "cell"])
        .withColumn("distance_km", distance_km(position, F.col("donor_position")))
        .filter(F.col("distance_km") <= radius_km)
        .groupBy(READING_KEY)
        .agg(
            F.min(F.struct("distance_km", "donor_station_id", "temperature_c")).alias(
                "best"
            )
        )
        .select(
            *READING_KEY,
            "best.donor_station_id",
            "best.distance_km",
            "best.temperature_c"
        )
    )
