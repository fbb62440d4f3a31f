"""Spatial outlier detection: temperatures that deviate from those of nearby stations.

Pairs of readings are never shuffled. Each reading is replicated to the few grid cells in range, so
a cell's *pool* holds all neighbours of its stations at each instant, sorted by temperature. Sorting
allows most readings to be pruned cheaply, and only the rest need an exact neighbour search.

Per-cell replication happens after the shuffle. Readings are batched by station, so the position is
stored once per batch, and each batch is sent only once to each *region* of many cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, chord_km, distance_km, grid_cell
from skyledger.functions.time import epoch_hour
from skyledger.operators.lookup import lookup_join
from skyledger.operators.readings import READING_KEY, temperature_readings
from skyledger.operators.sizing import task_count
from skyledger.operators.spatial import gridded_stations
from skyledger.storage import checkpoint

_NUM_OCTANTS = 2 ** len(AXES)
_CELLS_PER_REGION_SIDE = 8


def find_spatial_outliers(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = 50.0,
    tolerance_c: float = 5.0,
    min_neighbours: int = 2,
) -> DataFrame:
    """Find temperatures that deviate from the exact median of nearby stations at the same instant."""
    member = F.struct("temperature_c", "station_id", "position", "octant")
    pools = (
        replicate_readings_to_pools(readings, stations, radius_km)
        .groupBy("region", "slot", "pool", "instant")
        .agg(
            F.sort_array(F.collect_list(member)).alias("members"),
            F.array(
                *[F.count_if(F.col("octant") == n) for n in range(_NUM_OCTANTS)]
            ).alias("octants"),
            F.struct(*[F.min(f"position.{axis}").alias(axis) for axis in AXES]).alias(
                "low"
            ),
            F.struct(*[F.max(f"position.{axis}").alias(axis) for axis in AXES]).alias(
                "high"
            ),
            (F.max("temperature_c") - F.min("temperature_c")).alias("spread"),
        )
        .filter(F.col("spread") > tolerance_c)
    )

    def evaluate_reading(reading: Column, rank: Column) -> Column:
        is_candidate = reading["octant"].isNotNull() & _is_outlier_candidate(
            reading, tolerance_c, min_neighbours
        )
        return F.when(is_candidate, _compare_with_neighbours(reading, rank, radius_km))

    return (
        pools.select("instant", F.inline(F.transform("members", evaluate_reading)))
        .filter(F.col("neighbours") >= min_neighbours)
        .filter(
            F.abs(F.col("temperature_c") - F.col("neighbour_median_c")) > tolerance_c
        )
        .select(*READING_KEY, "temperature_c", "neighbours", "neighbour_median_c")
    )


def replicate_readings_to_pools(
    readings: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Replicate each temperature reading to the ``pool`` of every cell in range (at most 27).

    ``octant`` is set only in the pool of the reading's own cell. An octant (an eighth of a cell) is
    small enough that all its stations are neighbours. Rows are partitioned by the pool's ``region``
    and the instant's ``slot``, with enough slots to mitigate skew in the largest region.
    """
    spark = readings.sparkSession
    station_pools = checkpoint(_pools_by_region(stations, radius_km))
    station_counts = (
        readings.groupBy("station_id").count().join(station_pools, "station_id")
    )
    region_counts = station_counts.groupBy("region").agg(
        F.sum(F.col("count") * F.size("pools")).alias("rows")
    )
    total_rows, max_region_rows = region_counts.agg(
        F.sum("rows"), F.max("rows")
    ).first()

    instant = F.col("instant")
    hour_bucket = F.pmod(
        F.xxhash64(epoch_hour(instant)), F.lit(2 * task_count(spark, max_region_rows))
    )
    batches = (
        temperature_readings(readings)
        .withColumn("slot", hour_bucket * 60 + F.minute(instant))
        .repartition(task_count(spark, readings.count()), "station_id", "slot")
        .groupBy("station_id", "slot")
        .agg(F.collect_list(F.struct(instant, "temperature_c")).alias("pack"))
        .select("station_id", "slot", "pack.instant", "pack.temperature_c")
    )
    octant = F.when(F.col("pool") == F.col("cell"), F.col("octant")).alias("octant")
    exploded_readings = F.inline(F.arrays_zip(instant, "temperature_c"))
    return (
        lookup_join(
            batches, station_pools, ["station_id"], "slot", "inner", count_in=readings
        )
        .repartition(task_count(spark, total_rows), "region", "slot")
        .withColumn("pool", F.explode("pools"))
        .select(
            "region",
            "slot",
            "pool",
            "station_id",
            "position",
            octant,
            exploded_readings,
        )
    )


def _pools_by_region(stations: DataFrame, radius_km: float) -> DataFrame:
    """Return each station's ``pools`` per ``region``, along with its own ``cell`` and ``octant``."""
    cell_size = chord_km(radius_km)
    position = F.col("position")
    axis_halves = [
        F.pmod(F.floor(position[axis] / cell_size * 2), F.lit(2)) for axis in AXES
    ]
    octant = sum(half * 2**bit for bit, half in enumerate(axis_halves)).cast("int")
    station_cells = gridded_stations(stations, cell_size, radius_km)
    pool_regions = station_cells.filter(F.col("station_id") == F.col("cell")).select(
        F.col("cell").alias("pool"),
        F.xxhash64(grid_cell(position, _CELLS_PER_REGION_SIDE * cell_size)).alias(
            "region"
        ),
    )
    station_pools = station_cells.withColumn("pool", F.explode("around"))
    return (
        lookup_join(station_pools, pool_regions, ["pool"], "station_id", "inner")
        .groupBy("station_id", "region")
        .agg(F.collect_set("pool").alias("pools"))
        .join(
            station_cells.select(
                "station_id", position, "cell", octant.alias("octant")
            ),
            "station_id",
        )
    )


def _is_outlier_candidate(
    reading: Column, tolerance_c: float, min_neighbours: int
) -> Column:
    """Check a necessary condition for a reading to be an outlier.

    At least half of an outlier's neighbours must differ from it by more than ``tolerance_c`` in the
    same direction, so its pool must contain at least that many such readings.
    """
    members = F.col("members")
    temperature = reading["temperature_c"]
    min_count = F.greatest(
        F.col("octants")[reading["octant"]] - 1, F.lit(max(min_neighbours, 1))
    )
    half_count = F.ceil(min_count / 2).cast("int")
    low_c, high_c = (
        F.try_element_at(members, index)["temperature_c"]
        for index in (half_count, -half_count)
    )
    return (temperature - low_c > tolerance_c) | (high_c - temperature > tolerance_c)


def _compare_with_neighbours(reading: Column, rank: Column, radius_km: float) -> Column:
    """Return a struct of the reading, its neighbour count and the neighbours' median temperature."""
    members = F.col("members")
    position = reading["position"]

    def build_stats(count: Column, get_neighbour) -> Column:
        lower, upper = (
            get_neighbour(F.shiftright(count - offset, 1))["temperature_c"]
            for offset in (1, 0)
        )
        return F.struct(
            reading["station_id"].alias("station_id"),
            reading["temperature_c"].alias("temperature_c"),
            count.cast("bigint").alias("neighbours"),
            ((lower + upper) / 2).alias("neighbour_median_c"),
        )

    # Fast path: if the pool's bounding box is within the radius, look up the median by rank.
    max_deltas = [
        F.greatest(position[a] - F.col("low")[a], F.col("high")[a] - position[a])
        for a in AXES
    ]
    all_within_radius = (
        sum(delta * delta for delta in max_deltas) < (0.999 * chord_km(radius_km)) ** 2
    )
    full_pool_stats = build_stats(
        F.size(members) - 1, lambda n: F.get(members, n + (n >= rank).cast("int"))
    )

    neighbours = F.filter(
        members,
        lambda other, n: (n != rank)
        & (distance_km(position, other["position"]) <= radius_km),
    )
    filtered_stats = F.transform(
        F.array(neighbours),
        lambda matches: build_stats(F.size(matches), lambda n: F.get(matches, n)),
    )
    return F.when(all_within_radius, full_pool_stats).otherwise(filtered_stats[0])
