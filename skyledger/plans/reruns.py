"""Compaction and change detection for jobs that recompute the full history on every run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.arrivals import received_before
from skyledger.operators.readings import nullify_missing, with_instant
from skyledger.operators.statistics import exact_fill_values
from skyledger.operators.subtotals import (
    compute_daily_subtotals,
    rollup_subtotals_to_daily,
    impute_daily_subtotals,
)
from skyledger.schema import CONDITIONS
from skyledger.sources.tables import FolderTable
from skyledger.storage import checkpoint


def compact(table: FolderTable, keys: Sequence[str], watch: str) -> None:
    """Deduplicate rows appended by reruns, keeping the row with the highest ID for each key.

    ``versions`` counts the rows each key had, and ``restated`` flags whether they differed in
    the ``watch`` column. Both are carried forward across compactions. The old data remains
    readable until the new data is fully written.
    """
    df = table.read()
    if "versions" not in df.columns:
        df = df.withColumns({"versions": F.lit(1), "restated": F.lit(False)})
    value_columns = [
        name for name in df.columns if name not in (*keys, "versions", "restated")
    ]
    latest = df.groupBy(*keys).agg(
        *[F.max_by(name, "id").alias(name) for name in value_columns],
        F.sum("versions").alias("versions"),
        (F.bool_or("restated") | ~F.min(watch).eqNullSafe(F.max(watch))).alias(
            "restated"
        ),
    )
    table.replace(latest.select(df.columns))


def detect_rerun_changes(
    readings: DataFrame, last_run: date, tolerance: float = 1e-6
) -> DataFrame:
    """Return the days that a full rerun would add or change relative to the run on ``last_run``.

    A day can change without receiving new rows, because new rows elsewhere affect the fill values.
    """
    date_column = "formatted_date"
    flagged = readings.withColumn("seen", received_before(last_run))
    subtotals = checkpoint(
        compute_daily_subtotals(
            nullify_missing(with_instant(flagged, date_column)), by=["seen"]
        )
    )

    def build_daily(predicate: Column) -> DataFrame:
        fill_values = exact_fill_values(flagged.filter(predicate), CONDITIONS)
        return rollup_subtotals_to_daily(
            impute_daily_subtotals(subtotals.filter(predicate), fill_values)
        )

    old_daily = build_daily(F.col("seen"))
    new_daily = build_daily(F.lit(True))
    new_row_counts = (
        subtotals.filter(~F.col("seen"))
        .groupBy(F.col("day").alias(date_column))
        .agg(F.sum("readings").alias("new_rows"))
    )
    column_types = dict(new_daily.drop(date_column).dtypes)

    def has_changed(name: str) -> Column:
        old_value = F.col(f"old.{name}")
        new_value = F.col(name)
        is_different = ~old_value.eqNullSafe(new_value)
        if column_types[name] != "double":
            return is_different
        return is_different & F.coalesce(
            F.abs(old_value - new_value) > tolerance, F.lit(True)
        )

    is_added = F.col("old").isNull()
    changed_columns = F.concat_ws(
        ",", *[F.when(has_changed(name), name) for name in column_types]
    )
    return (
        new_daily.join(
            old_daily.select(date_column, F.struct(*column_types).alias("old")),
            date_column,
            "left",
        )
        .filter(is_added | (changed_columns != ""))
        .join(new_row_counts, date_column, "left")
        .select(
            date_column,
            F.when(is_added, "added").otherwise("changed").alias("change_kind"),
            F.when(~is_added, changed_columns).alias("changed_columns"),
            F.coalesce("new_rows", F.lit(0)).alias("new_rows"),
            F.col("old.avg_temperature_c").alias("old_avg_temperature_c"),
            F.col("avg_temperature_c").alias("new_avg_temperature_c"),
        )
    )
