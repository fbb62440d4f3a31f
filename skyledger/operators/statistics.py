"""Exact medians and modes that avoid collecting a large group's values in a single task.

Spark's built-in ``median`` and ``mode`` keep every distinct value of a group in one aggregation
buffer, so they are only used on groups whose size has been checked. Larger groups are
pre-aggregated to value counts and, if cardinality is still too high, clipped around the median.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.values import array_literal, clamp
from skyledger.operators.lookup import lookup_join
from skyledger.operators.readings import nullify_missing, missing_to_null
from skyledger.storage import checkpoint

MAX_VALUES_PER_TASK = 100_000
_BUCKET_BITS = 7

FillValues = dict[str, float | str | None]


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each value per ``column_name`` in a single pass.

    The value is in ``number`` or ``text``, depending on the column's type. Both are null for
    missing values. Sensors have fixed precision, so cardinality is low and the shuffle is small.
    """
    text_columns = _text_columns(df, columns)
    numeric_values = [
        F.lit(None) if name in text_columns else missing_to_null(df, name)
        for name in columns
    ]
    text_value = F.coalesce(
        *[
            F.when(F.col("index") == columns.index(name), missing_to_null(df, name))
            for name in text_columns
        ],
        F.lit(None).cast("string"),
    )
    exploded = df.select(
        *by,
        *text_columns,
        F.posexplode(F.array(*numeric_values).cast("array<double>")).alias(
            "index", "number"
        ),
    )
    counts = exploded.groupBy(*by, "index", "number", text_value.alias("text")).agg(
        F.count("*").alias("n")
    )
    column_name = F.lit(list(columns))[F.col("index")].alias("column_name")
    return counts.select(*by, column_name, "number", "text", "n")


def mode_from_counts(value: Column, count: Column) -> Column:
    """Aggregate value counts to the non-null mode, choosing the smallest value on ties."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value)))


def summarize_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each column's non-null and missing counts, median and mode from ``value_counts``."""
    keys = [*by, "column_name"]
    counts = checkpoint(counts)
    while _has_high_cardinality_group(counts, keys):
        counts = checkpoint(_clip_tails(counts, keys))

    is_missing = F.col("number").isNull() & F.col("text").isNull()
    return counts.groupBy(keys).agg(
        F.sum(F.when(is_missing, 0).otherwise(F.col("n"))).alias("value_count"),
        F.sum(F.when(is_missing, F.col("n")).otherwise(0)).alias("missing_count"),
        F.percentile("number", 0.5, F.col("n")).alias("median_value"),
        mode_from_counts(F.col("text"), F.col("n")).alias("mode_value"),
    )


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run ``summarize_counts`` on the whole table, returning one row per column even if it is empty."""
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("n")
    )
    return summarize_counts(value_counts(df, columns).unionByName(zero_counts, True))


def as_fill_values(statistics: DataFrame) -> FillValues:
    """Collect table-level statistics into a mapping from column name to median or mode."""
    return {
        row.column_name: (
            row.mode_value if row.median_value is None else row.median_value
        )
        for row in statistics.collect()
    }


def exact_fill_values(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return the table-level median of each numeric column and mode of each string column."""
    return as_fill_values(column_statistics(df, columns))


def approximate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> FillValues:
    """Estimate medians with quantile sketches, within a relative rank error of ``1 / accuracy``."""
    medians = [
        F.percentile_approx(missing_to_null(df, name), 0.5, accuracy)
        for name in columns
    ]
    return dict(zip(columns, df.agg(*medians).first()))


def split_large_groups(
    df: DataFrame, by: Sequence[str], spread_by: str, counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and oversized groups (``None`` if all fit).

    ``df`` is scanned more than once, so stage it if it is expensive to compute.

    Args:
        counts: Precomputed ``readings`` counts that sum to each group's size. Saves one scan.
    """
    counts = df.select(*by, F.lit(1).alias("readings")) if counts is None else counts
    group_sizes = counts.groupBy(*by).agg(F.sum("readings").alias("_size"))
    large_groups = checkpoint(group_sizes.filter(F.col("_size") > MAX_VALUES_PER_TASK))
    if large_groups.isEmpty():
        return df, None
    joined = lookup_join(df, large_groups, by, spread_by)
    is_large = F.col("_size").isNotNull()
    return joined.filter(~is_large).drop("_size"), joined.filter(is_large).drop("_size")


def compute_group_fill_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with each numeric column's median and each string column's mode.

    ``counts`` is passed through to ``split_large_groups``.
    """
    text_columns = _text_columns(df, columns)
    small_groups, large_groups = split_large_groups(
        nullify_missing(df.select(*by, *columns), columns), by, columns[0], counts
    )

    def builtin_agg(name: str) -> Column:
        return (
            F.mode(name, deterministic=True) if name in text_columns else F.median(name)
        ).alias(name)

    def summary_agg(name: str) -> Column:
        statistic = F.col("mode_value" if name in text_columns else "median_value")
        return F.max(F.when(F.col("column_name") == name, statistic)).alias(name)

    fill_values = small_groups.groupBy(*by).agg(*map(builtin_agg, columns))
    if large_groups is None:
        return fill_values
    summaries = summarize_counts(value_counts(large_groups, columns, by), by)
    return fill_values.unionByName(
        summaries.groupBy(*by).agg(*map(summary_agg, columns))
    )


def _text_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if df.schema[name].dataType.typeName() == "string"]


def _has_high_cardinality_group(counts: DataFrame, keys: Sequence[str]) -> bool:
    cardinalities = counts.groupBy(*keys).agg(F.count("number").alias("width"))
    return not cardinalities.filter(F.col("width") > MAX_VALUES_PER_TASK).isEmpty()


def _clip_tails(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clip each high-cardinality group to the quantile buckets that contain its middle ranks.

    Values outside those buckets are clamped to the nearest bound. No value crosses the median,
    so the median is preserved exactly.
    """
    num_buckets = 2**_BUCKET_BITS
    probabilities = array_literal(
        [index / num_buckets for index in range(num_buckets)], "double"
    )
    boundaries = (
        counts.groupBy(*keys)
        .agg(
            F.count("number").alias("width"),
            F.percentile_approx("number", probabilities, 4 * num_buckets).alias("cuts"),
        )
        .filter(F.col("width") > MAX_VALUES_PER_TASK)
    )
    bucketed = counts.filter(F.col("number").isNotNull()).withColumn("slice", F.lit(0))
    bucketed = lookup_join(bucketed, boundaries, keys, spread_by="number", how="inner")
    # Binary search for the last bucket boundary below each value.
    for bit in reversed(range(_BUCKET_BITS)):
        candidate = F.col("slice") + 2**bit
        is_above = F.col("number") > F.col("cuts")[candidate]
        bucketed = bucketed.withColumn(
            "slice", F.when(is_above, candidate).otherwise(F.col("slice"))
        )
    buckets = bucketed.groupBy(*keys, "slice").agg(
        F.sum("n").alias("n"),
        F.min("number").alias("low"),
        F.max("number").alias("high"),
    )
    group_window = Window.partitionBy(*keys)
    median_bounds = (
        buckets.withColumn("through", F.sum("n").over(group_window.orderBy("slice")))
        .withColumn("total", F.sum("n").over(group_window))
        .filter(
            F.col("total").between(
                2 * (F.col("through") - F.col("n")), 2 * F.col("through")
            )
        )
        .groupBy(*keys)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    clipped_value = clamp(F.col("number"), F.col("low"), F.col("high")).alias("number")
    return (
        lookup_join(counts, median_bounds, keys, spread_by="number")
        .groupBy(*keys, clipped_value, "text")
        .agg(F.sum("n").alias("n"))
    )
