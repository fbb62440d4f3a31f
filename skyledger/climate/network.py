"""Corrections for station coverage bias in network-wide statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.time import month_label, month_of
from skyledger.operators.components import connected_components
from skyledger.operators.lookup import lookup_join
from skyledger.operators.readings import temperature_readings
from skyledger.operators.spatial import find_neighbourhoods
from skyledger.storage import checkpoint


def cluster_stations(stations: DataFrame, radius_km: float = 20.0) -> DataFrame:
    """Cluster nearby stations into connected components, labelled by minimum ``station_id``."""
    edges_df = find_neighbourhoods(stations, radius_km).reach.select(
        "station_id", "patch.leader"
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "station_id"
    )
    cluster_sizes_df = components_df.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    clustered_df = stations.join(components_df, "station_id", "left").select(
        "station_id", F.coalesce("root", "station_id").alias("group_id")
    )
    return lookup_join(
        clustered_df, cluster_sizes_df, ["group_id"], "station_id"
    ).fillna({"group_size": 1})


def adjusted_area_months(
    readings: DataFrame, stations: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute monthly area temperatures, adjusted for bias from stations opening and closing.

    A station's monthly mean is modelled as an area-month level plus a station offset, fitted by
    alternating least squares. Each station's monthly means are packed into one row, so an
    iteration only needs to shuffle the small table of levels.
    """
    monthly_means_df = (
        temperature_readings(readings)
        .groupBy("station_id", month_of(F.col("instant")).alias("month"))
        .agg(F.avg("temperature_c").alias("mean"))
        .groupBy("station_id")
        .agg(F.collect_list(F.struct("month", "mean")).alias("cells"))
    )
    areas_df = stations.filter(F.col("area").isNotNull()).select("station_id", "area")
    series_df = checkpoint(monthly_means_df.join(areas_df, "station_id"))

    levels_df = _estimate_area_levels(series_df.withColumn("offset", F.lit(0.0)))
    for _ in range(iterations - 1):
        level_by_month = F.map_from_entries(
            F.collect_list(F.struct("month", "adjusted_c"))
        )
        area_levels_df = levels_df.groupBy("area").agg(level_by_month.alias("level"))
        residual_sum = F.aggregate(
            "cells",
            F.lit(0.0),
            lambda acc, x: acc + x["mean"] - F.col("level")[x["month"]],
        )
        joined_df = lookup_join(
            series_df, area_levels_df, ["area"], spread_by="station_id"
        )
        levels_df = _estimate_area_levels(
            joined_df.withColumn("offset", residual_sum / F.size("cells"))
        )
    return levels_df.withColumn("month", month_label(F.col("month")))


def _estimate_area_levels(series_df: DataFrame) -> DataFrame:
    return (
        series_df.select("area", "offset", F.inline("cells"))
        .groupBy("area", "month")
        .agg(
            F.count("*").alias("stations"),
            F.avg("mean").alias("plain_c"),
            F.avg(F.col("mean") - F.col("offset")).alias("adjusted_c"),
        )
    )
