"""Daily and monthly rollups.

Every aggregate here has a fixed-size buffer, so partial aggregation reduces each task's rows
before the shuffle and skew by day, month or station adds no extra cost.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.time import day_of, month_label, month_of
from skyledger.functions.wind import wind_strength
from skyledger.operators.statistics import mode_from_counts
from skyledger.schema import CONDITIONS, DAILY_MEAN_COLUMNS, MONTHLY_MEAN_COLUMNS
from skyledger.storage import checkpoint


class MonthlyLayout(Enum):
    """Naming scheme for the monthly table's period and mean columns."""

    LABEL = "one yyyy-MM column; means prefixed with avg_"
    YEAR_MONTH = "year and month numbers; means prefixed with avg_"
    PLAIN = "year and month numbers; means named after their measures"


def mean_aggregates(columns: Sequence[str]) -> list[Column]:
    return [F.avg(name).alias(f"avg_{name}") for name in columns]


def first_reading(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build an aggregate that returns ``columns`` of the earliest reading as the struct ``first``.

    Timestamp ties are broken by the lowest ``obs_id`` and then by the column values, so the
    result does not depend on input order.
    """
    tie_breakers = (
        [F.isnull("obs_id").alias("no_id"), "obs_id"] if "obs_id" in df.columns else []
    )
    return F.min(F.struct("formatted_date", *tie_breakers, *columns)).alias("first")


def first_non_null_aggs(
    columns: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    """Build aggregates for each column's first non-null value, possibly from different rows."""
    sort_key = F.struct(*order_by)
    return [
        F.min_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in columns
    ]


def sum_count_aggs(columns: Sequence[str]) -> list[Column]:
    """Build ``sum_`` and ``count_`` aggregates per column, so that means can be merged later."""
    sums = [F.sum(name).alias(f"sum_{name}") for name in columns]
    return [*sums, *[F.count(name).alias(f"count_{name}") for name in columns]]


def merge_sum_count_aggs(columns: Sequence[str]) -> list[Column]:
    """Build aggregates that merge ``sum_count_aggs`` results and their ``readings`` counts."""
    names = [
        "readings",
        *(f"{prefix}_{name}" for prefix in ("sum", "count") for name in columns),
    ]
    return [F.sum(name).alias(name) for name in names]


def imputed_sum(name: str, fill_value: Column | float | None) -> Column:
    """Return a ``sum_count_aggs`` sum with ``fill_value`` added for each missing value."""
    total = F.col(f"sum_{name}")
    missing_count = F.col("readings") - F.col(f"count_{name}")
    return F.when(missing_count == 0, total).otherwise(
        F.coalesce(total, F.lit(0.0)) + missing_count * F.lit(fill_value)
    )


def merged_mean(name: str) -> Column:
    """Build an aggregate for the overall mean from ``sum_count_aggs`` results."""
    return F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}"))


def build_daily_table(
    cleaned_df: DataFrame, *, by: Sequence[str] = (), dense: bool = False
) -> DataFrame:
    """Return each UTC day's first reading and its mean temperature, humidity and wind speed.

    ``dense`` adds a row of nulls for every day without a reading.
    """
    instant = F.col("formatted_date")
    daily_df = (
        cleaned_df.filter(instant.isNotNull())
        .groupBy(*by, day_of(instant).alias("day"))
        .agg(
            first_reading(cleaned_df, CONDITIONS), *mean_aggregates(DAILY_MEAN_COLUMNS)
        )
        .select(
            *by,
            F.col("day").alias("formatted_date"),
            *[f"first.{name}" for name in CONDITIONS],
            wind_strength(F.col("first.wind_speed_kmh")).alias("wind_strength"),
            *[f"avg_{name}" for name in DAILY_MEAN_COLUMNS],
        )
    )
    return fill_missing_days(daily_df, "formatted_date", by) if dense else daily_df


def fill_missing_days(
    daily_df: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a row of nulls for each missing day between a group's first and last dates."""
    epoch_day = F.unix_date(date_col)
    if not by:
        daily_df = checkpoint(daily_df)
        date_range_df = daily_df.agg(
            F.sequence(F.min(epoch_day), F.max(epoch_day)).alias("days")
        )
        calendar_df = date_range_df.select(F.explode("days").alias(date_col))
        return calendar_df.withColumn(date_col, F.date_from_unix_date(date_col)).join(
            daily_df, date_col, "left"
        )

    # With many groups the table is large, so avoid a join by exploding the gap after each row.
    next_day = F.lead(epoch_day).over(Window.partitionBy(*by).orderBy(date_col))
    exploded_df = daily_df.withColumn(
        "_gap", F.coalesce(next_day - epoch_day - 1, F.lit(0))
    ).withColumn("_offset", F.explode(F.sequence(F.lit(0), "_gap")))
    value_cols = [name for name in daily_df.columns if name not in (*by, date_col)]
    return exploded_df.select(
        *by,
        F.date_add(date_col, "_offset").alias(date_col),
        *[
            F.when(F.col("_offset") == 0, F.col(name)).alias(name)
            for name in value_cols
        ],
    )


def build_monthly_table(
    cleaned_df: DataFrame,
    *,
    by: Sequence[str] = (),
    layout: MonthlyLayout = MonthlyLayout.LABEL,
) -> DataFrame:
    """Return each UTC month's means over all its readings and its mode of ``precip_type``."""
    subtotals_df = monthly_subtotals(cleaned_df, "formatted_date", by)
    return rollup_subtotals_to_monthly(subtotals_df, by=by, layout=layout)


def monthly_subtotals(
    df: DataFrame, timestamp_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate sums and counts per month and ``precip_type``, for the means and the mode."""
    return (
        df.filter(F.col(timestamp_col).isNotNull())
        .groupBy(*by, month_of(F.col(timestamp_col)).alias("month"), "precip_type")
        .agg(F.count("*").alias("readings"), *sum_count_aggs(MONTHLY_MEAN_COLUMNS))
    )


def rollup_subtotals_to_monthly(
    subtotals_df: DataFrame,
    *,
    by: Sequence[str] = (),
    layout: MonthlyLayout = MonthlyLayout.LABEL,
    counted: bool = False,
) -> DataFrame:
    """Roll up monthly or finer-grained subtotals by month; ``counted`` adds ``readings``."""
    prefix = "" if layout is MonthlyLayout.PLAIN else "avg_"
    month = F.col("month")
    if layout is MonthlyLayout.LABEL:
        period_cols = [month_label(month).alias("month")]
    else:
        period_cols = [F.year(month).alias("year"), F.month(month).alias("month")]
    by_precip_type_df = subtotals_df.groupBy(*by, month, "precip_type").agg(
        *merge_sum_count_aggs(MONTHLY_MEAN_COLUMNS)
    )
    monthly_df = by_precip_type_df.groupBy(*by, *period_cols).agg(
        *[merged_mean(name).alias(prefix + name) for name in MONTHLY_MEAN_COLUMNS],
        mode_from_counts(F.col("precip_type"), F.col("readings")).alias(
            "mode_precip_type"
        ),
        F.sum("readings").alias("readings"),
    )
    return monthly_df if counted else monthly_df.drop("readings")
