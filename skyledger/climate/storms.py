"""Storm detection using connected components of high-wind readings close in space and time.

Readings are grouped into spatiotemporal buckets small enough that all readings in a bucket are
linked. Each bucket is then compared only with its neighbours, and a single linked pair of
readings is enough to connect two buckets.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import chord_km, distance_km
from skyledger.functions.time import epoch_micros
from skyledger.functions.wind import wind_strength
from skyledger.operators.components import connected_components
from skyledger.operators.readings import current_readings
from skyledger.operators.spatial import gridded_stations
from skyledger.schema import WIND_CLASSES
from skyledger.storage import stage


def detect_storms(
    readings: DataFrame,
    stations: DataFrame,
    threshold_kmh: float = WIND_CLASSES["Strong Breeze"],
    radius_km: float = 50.0,
    max_gap: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Return one row per storm, identified by its minimum ``obs_id``, with its extent and peak.

    Uses current readings with wind above ``threshold_kmh`` from stations with a known location.
    Readings are linked if they are at most ``radius_km`` and ``max_gap`` apart. Ties for peak
    wind are broken by the lowest ``station_id``.
    """
    speed = F.col("wind_speed_kmh")
    instant = F.col("instant")
    time_slot = F.floor(
        epoch_micros(instant) / (max_gap // timedelta(microseconds=1))
    ).alias("slot")
    gusts_df = (
        current_readings(readings)
        .filter(speed > threshold_kmh)
        .groupBy("station_id", time_slot)
        .agg(
            F.min("obs_id").alias("obs_id"),
            F.min(instant).alias("first"),
            F.max(instant).alias("last"),
            F.count("*").alias("readings"),
            F.max(speed).alias("peak"),
        )
    )
    station_cells_df = gridded_stations(
        stations, 0.999 * chord_km(radius_km) / math.sqrt(3), radius_km
    )
    buckets_df = stage(
        gusts_df.join(station_cells_df, "station_id")
        .groupBy("cell", "around", "slot")
        .agg(
            F.min("obs_id").alias("node"),
            F.collect_list(F.struct(*gusts_df.drop("slot").columns, "position")).alias(
                "gusts"
            ),
        )
    )
    components_df = connected_components(
        _build_storm_edges(buckets_df, radius_km, max_gap)
    )
    return (
        buckets_df.join(components_df, "node", "left")
        .select(F.coalesce("root", "node").alias("storm_id"), F.inline("gusts"))
        .groupBy("storm_id")
        .agg(
            F.min("first").alias("storm_start"),
            F.max("last").alias("storm_end"),
            F.sum("readings").alias("readings"),
            F.count_distinct("station_id").alias("stations"),
            F.max("peak").alias("peak_wind_kmh"),
            wind_strength(F.max("peak")).alias("peak_strength"),
            F.min_by("station_id", F.struct(-F.col("peak"), "station_id")).alias(
                "peak_station_id"
            ),
        )
    )


def _build_storm_edges(
    buckets_df: DataFrame, radius_km: float, max_gap: timedelta
) -> DataFrame:
    """Build edges between buckets with a linked pair of gusts in the same or next time slot."""
    probes_df = (
        buckets_df.withColumn("cell", F.explode("around"))
        .withColumn("step", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("slot", F.col("slot") + F.col("step"))
        .select(
            "cell",
            "slot",
            "step",
            F.col("node").alias("seeker"),
            F.col("gusts").alias("own"),
        )
    )

    def are_linked(left: Column, right: Column) -> Column:
        is_near = distance_km(left["position"], right["position"]) <= radius_km
        return (right["first"] - left["last"] <= max_gap) & is_near

    is_canonical_pair = (F.col("step") == 1) | (F.col("seeker") < F.col("node"))
    has_link = F.exists(
        "own", lambda left: F.exists("gusts", lambda right: are_linked(left, right))
    )
    return (
        probes_df.join(buckets_df, ["cell", "slot"])
        .filter(is_canonical_pair & has_link)
        .select("seeker", "node")
    )
