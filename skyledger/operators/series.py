"""Skew-resistant window operations over each station's time series.

One station may account for a large share of all rows, so windows are partitioned by station
and time block. Block boundaries are handled by replicating rows into adjacent blocks or by
merging boundary rows in a second pass. The block duration does not affect the results.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.time import epoch_micros, seconds_between
from skyledger.operators.sizing import task_count

# Pass a shorter block if a station's daily volume is too large for one task.
BLOCK_DURATION = timedelta(days=1)


def assign_time_blocks(
    df: DataFrame,
    block: timedelta,
    look_back: timedelta,
    look_ahead: timedelta = timedelta(0),
) -> DataFrame:
    """Replicate each reading into every ``block`` that needs it for look-back or look-ahead.

    For rows flagged ``at_home``, ``block_window`` contains all readings in that range. The
    other rows are overlap copies from adjacent blocks; filter them out afterwards.
    """
    instant = F.col("instant")
    first_block = _block_index(instant - look_ahead, block)
    last_block = _block_index(instant + look_back, block)
    exploded_df = df.withColumn("block", F.explode(F.sequence(first_block, last_block)))
    return exploded_df.withColumn(
        "at_home", F.col("block") == _block_index(instant, block)
    )


def block_window(order_by: str | Column = "instant") -> WindowSpec:
    return Window.partitionBy("station_id", "block").orderBy(order_by)


def find_time_gaps(
    df: DataFrame, longer_than_seconds: Column, block: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` of each station's gaps over ``longer_than_seconds``."""
    instant = F.col("instant")
    previous = F.col("previous")
    exceeds_threshold = seconds_between(previous, instant) > longer_than_seconds
    candidates_df = (
        df.withColumn("block", _block_index(instant, block))
        .withColumn("previous", F.lag(instant).over(block_window()))
        .withColumn(
            "on_edge", previous.isNull() | F.lead(instant).over(block_window()).isNull()
        )
        .filter(F.col("on_edge") | exceeds_threshold)
    )
    return (
        _merge_boundary_rows(candidates_df)
        .withColumn(
            "previous", F.coalesce(previous, F.lag(instant).over(block_window()))
        )
        .filter(exceeds_threshold)
        .select("station_id", previous.alias("gap_start"), instant.alias("gap_end"))
    )


def find_constant_runs(
    df: DataFrame,
    measures: Sequence[str],
    min_readings: int,
    block: timedelta = BLOCK_DURATION,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Find runs of consecutive readings in which a ``measure`` has the same non-null ``value``.

    Each block is split into constant-value segments. A block's first segment is merged with the
    last segment of the station's previous block if their values match. Segments and runs are
    emitted from their last rows, so each task holds only one sort of a bounded number of rows.

    Args:
        count_in: Derive the partition count from this table, if it is cheaper to count than ``df``.
    """
    num_partitions = task_count(
        df.sparkSession, (df if count_in is None else count_in).count()
    )
    instant = F.col("instant")
    rank = F.col("rank")
    window = block_window()

    def build_segment(measure: str) -> Column:
        value = F.col(measure)
        is_block_end = F.lead(instant).over(window).isNull()
        is_segment_start = (rank == 1) | ~value.eqNullSafe(F.lag(value).over(window))
        is_segment_end = is_block_end | ~value.eqNullSafe(F.lead(value).over(window))
        start_rank = _last_value_where(is_segment_start, rank, window)
        reading_count = (rank - start_rank + 1).cast("bigint")
        is_boundary = (start_rank == 1) | is_block_end
        segment = F.struct(
            F.lit(measure).alias("measure"),
            F.when(
                value.isNotNull(), _last_value_where(is_segment_start, value, window)
            ).alias("value"),
            _last_value_where(is_segment_start, instant, window).alias("start"),
            instant.alias("end"),
            reading_count.alias("readings"),
            (start_rank == 1).alias("opens"),
            is_boundary.alias("on_edge"),
        )
        is_run = value.isNotNull() & (reading_count >= min_readings)
        return F.when(is_segment_end & (is_boundary | is_run), segment)

    segments_df = (
        df.withColumn("block", _block_index(instant, block))
        .repartition(num_partitions, "station_id", "block")
        .withColumn("rank", F.row_number().over(window))
        .withColumn("pieces", F.array(*map(build_segment, measures)))
        .select("station_id", "block", F.inline("pieces"))
        .filter(F.col("measure").isNotNull())
    )

    keys = ["station_id", "block", "measure"]
    value = F.col("value")
    merge_window = Window.partitionBy(keys).orderBy("start")
    is_run_start = ~(F.col("opens") & value.eqNullSafe(F.lag(value).over(merge_window)))
    run_continues = F.lead("opens", 1, False).over(merge_window) & value.eqNullSafe(
        F.lead(value).over(merge_window)
    )
    running_count = F.sum("readings").over(_cumulative_window(merge_window))
    return (
        _merge_boundary_rows(segments_df)
        .repartition(num_partitions, *keys)
        .select(
            "station_id",
            "measure",
            _last_value_where(is_run_start, F.col("start"), merge_window).alias(
                "run_start"
            ),
            F.col("end").alias("run_end"),
            _last_value_where(is_run_start, value, merge_window).alias("value"),
            (
                running_count
                - _last_value_where(
                    is_run_start, running_count - F.col("readings"), merge_window
                )
            ).alias("readings"),
            (value.isNotNull() & ~run_continues).alias("is_whole"),
        )
        .filter(F.col("is_whole") & (F.col("readings") >= min_readings))
        .drop("is_whole")
    )


def group_by_consecutive_days(daily_df: DataFrame) -> GroupedData:
    """Group a station's ``day`` rows into runs of consecutive dates (gaps and islands)."""
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return daily_df.withColumn("spell", F.unix_date("day") - rank).groupBy(
        "station_id", "spell"
    )


def trailing_days_window(num_days: int) -> WindowSpec:
    """Return a per-station window of ``num_days`` calendar days ending on the current ``day``."""
    return (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - num_days, 0)
    )


def _block_index(instant: Column, block: timedelta) -> Column:
    return F.call_function(
        "div", epoch_micros(instant), F.lit(block // timedelta(microseconds=1))
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _last_value_where(condition: Column, value: Column, window: WindowSpec) -> Column:
    """Return the last non-null ``value`` where ``condition`` holds, up to the current row."""
    return F.last(F.when(condition, value), ignorenulls=True).over(
        _cumulative_window(window)
    )


def _merge_boundary_rows(df: DataFrame) -> DataFrame:
    """Reassign boundary (``on_edge``) rows, at most two per block, to one shared null block."""
    return df.withColumn("block", F.when(~F.col("on_edge"), F.col("block")))
