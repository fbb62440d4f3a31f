"""Streaming jobs that incrementally maintain the daily and monthly rollup tables."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.readings import (
    group_by_station_day,
    nullify_missing,
    timed_readings,
    with_instant,
)
from skyledger.operators.rollups import (
    merged_mean,
    merge_sum_count_aggs,
    monthly_subtotals,
    rollup_subtotals_to_monthly,
    sum_count_aggs,
)
from skyledger.operators.statistics import (
    FillValues,
    as_fill_values,
    summarize_counts,
    value_counts,
)
from skyledger.operators.subtotals import impute_totals
from skyledger.schema import DAILY_MEAN_COLUMNS, MONTHLY_MEAN_COLUMNS
from skyledger.sources.tables import FolderTable
from skyledger.storage import checkpoint
from skyledger.streaming.running import batch_load_name, for_each_batch
from skyledger.streaming.tally import LeveledSumStore

DAILY_COLUMNS = (
    "station_id",
    "day",
    "readings",
    "temperature_c",
    *(f"avg_{name}" for name in DAILY_MEAN_COLUMNS),
)

_DAY_KEY = ["station_id", "day"]
# Values are grouped into log-scale buckets with a relative width of about 1 / _RANGE_PRECISION.
_RANGE_PRECISION = 2048


def maintain_daily(
    feed: DataFrame,
    daily: FolderTable,
    late: FolderTable,
    max_delay: timedelta = timedelta(hours=48),
) -> DataStreamWriter:
    """Maintain one row per station and day; readings delayed beyond ``max_delay`` go to ``late``.

    Lateness is computed per row rather than from a watermark, so the result does not depend on
    batch boundaries. The stream is stateless: in addition to ``DAILY_COLUMNS``, the table stores
    running totals and the id of the last batch merged into each row. Partition it by day or month.
    """
    is_late = F.col("received_at") - F.col("instant") > max_delay

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings = timed_readings(batch_df)
        late.append(readings.filter(is_late), batch_load_name(batch_id))

        increments = checkpoint(
            _aggregate_daily_totals(readings.filter(~is_late), batch_id)
        )
        daily.create(_merge_daily_totals(increments).schema)
        existing = daily.read(daily.partitions_of(increments)).select(
            increments.columns
        )
        already_applied = existing.filter(F.col("batch_id") >= batch_id)
        pending = increments.join(already_applied, _DAY_KEY, "left_anti")
        daily.replace_partitions(_merge_daily_totals(existing.unionByName(pending)))

    return for_each_batch(feed, process_batch)


def maintain_monthly(feed: DataFrame, monthly: FolderTable) -> DataStreamWriter:
    """Incrementally update the monthly table to match a full recompute over all data received.

    New rows shift the medians, and therefore the imputed values of every month. Three running
    aggregates stored with the table keep this cheap: monthly totals before imputation, counts per
    distinct value, and counts per value bucket. Only the second grows with the feed, and a batch
    reads from it only the buckets that contain a median. Readings are never rescanned.
    """
    monthly_store, value_store, bucket_store = (
        LeveledSumStore(monthly.spark, f"{monthly.folder}/tallies/{name}", keys)
        for name, keys in {
            "months": ["month", "precip_type"],
            "values": ["column_name", "range", "number"],
            "ranges": ["column_name", "range", "text"],
        }.items()
    )
    number = F.col("number")
    bucket = F.floor(F.signum(number) * F.log1p(F.abs(number)) * _RANGE_PRECISION)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = value_counts(batch_df, ["precip_type", *MONTHLY_MEAN_COLUMNS])
        counts = checkpoint(counts.withColumn("range", bucket))
        fill_values = _compute_fill_values(
            bucket_store.add(batch_id, counts.drop("number")),
            value_store.add(batch_id, counts.drop("text")),
        )
        subtotals = monthly_subtotals(
            nullify_missing(with_instant(batch_df)), "instant"
        )
        imputed = impute_totals(monthly_store.add(batch_id, subtotals), fill_values)
        monthly.upsert(rollup_subtotals_to_monthly(imputed, counted=True), ["month"])

    return for_each_batch(feed, process_batch)


def _aggregate_daily_totals(readings: DataFrame, batch_id: int) -> DataFrame:
    has_temperature = F.col("temperature_c").isNotNull()
    return group_by_station_day(nullify_missing(readings)).agg(
        F.count("*").alias("readings"),
        F.min(
            F.when(has_temperature, F.struct("instant", "obs_id", "temperature_c"))
        ).alias("first"),
        *sum_count_aggs(DAILY_MEAN_COLUMNS),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )


def _merge_daily_totals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy(_DAY_KEY).agg(
        F.min("first")["temperature_c"].alias("temperature_c"),
        *[merged_mean(name).alias(f"avg_{name}") for name in DAILY_MEAN_COLUMNS],
        F.min("first").alias("first"),
        *merge_sum_count_aggs(DAILY_MEAN_COLUMNS),
        F.max("batch_id").alias("batch_id"),
    )


def _compute_fill_values(
    counts_by_bucket: DataFrame, counts_by_value: DataFrame
) -> FillValues:
    """Compute the exact medians and the mode, reading per-value counts only for the median buckets."""
    n = F.col("n")
    column_window = Window.partitionBy("column_name")
    sizes = (
        counts_by_bucket.dropna(subset="range")
        .groupBy("column_name", "range")
        .agg(F.sum(n).alias("n"))
    )
    cumulative = F.sum(n).over(column_window.orderBy("range"))
    total = F.sum(n).over(column_window)
    # Buckets below or above the median can be collapsed to -inf or +inf without changing it.
    sentinel = F.when(2 * cumulative < total, -math.inf).when(
        2 * (cumulative - n) > total, math.inf
    )
    buckets = checkpoint(sizes.withColumn("number", sentinel))

    in_median_bucket = F.lit(False)
    for row in buckets.filter(F.col("number").isNull()).collect():
        in_median_bucket |= (F.col("column_name") == row.column_name) & (
            F.col("range") == row.range
        )
    numeric_counts = counts_by_value.filter(in_median_bucket).unionByName(
        buckets.dropna(subset="number")
    )
    counts = numeric_counts.unionByName(
        counts_by_bucket.dropna(subset="text"), allowMissingColumns=True
    )
    merged = counts.groupBy("column_name", "number", "text").agg(F.sum(n).alias("n"))
    return as_fill_values(summarize_counts(merged))
