"""Consecutive global row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import array_literal
from skyledger.storage import stage


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column that numbers the rows from ``start`` in the given order.

    Rows are range-partitioned, numbered within each partition and staged. Each partition is
    then offset by the row counts of the preceding ones. Tied rows share a partition, so end
    ``order_by`` with a tie-breaker if there may be many duplicates.
    """
    partitioned_df = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per partition, regardless of table size.
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    start_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=start
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, min_row_id, _), start_number in zip(
        partition_stats, start_numbers
    ):
        offsets[partition_id] = start_number - min_row_id

    offset = array_literal(offsets, "bigint")[F.col("_range")]
    return partitioned_df.select(
        (F.col("_place") + offset).alias(output_col), *df.columns
    )
