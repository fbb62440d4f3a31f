"""ETL for all stations in a single job, with per-station imputation and validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.readings import nullify_missing, with_instant
from skyledger.operators.rollups import rollup_subtotals_to_monthly
from skyledger.operators.statistics import compute_group_fill_values
from skyledger.operators.subtotals import (
    compute_daily_subtotals,
    rollup_subtotals_to_daily,
    impute_daily_subtotals,
)
from skyledger.operators.validation import STRICT_RULES, Rule, count_violations
from skyledger.plans.etl import DAILY_TABLE, MONTHLY_TABLE, Target
from skyledger.schema import CONDITIONS
from skyledger.storage import stage, staging

QUARANTINE_TABLE = "quarantined_daily_weather"

_STATION_KEY = ["station_id"]


def run_per_station(
    readings: DataFrame, target: Target, rules: Sequence[Rule] = STRICT_RULES
) -> None:
    """Overwrite the daily and monthly tables with the stations whose daily rows pass validation.

    Daily rows from failed stations are quarantined with their station's ``first_failure``, so
    one failing station does not block the others.
    """
    with staging(readings.sparkSession):
        subtotals = _compute_imputed_subtotals(
            readings.filter(F.col("station_id").isNotNull())
        )
        daily = stage(rollup_subtotals_to_daily(subtotals, by=_STATION_KEY))
        validation_results = count_violations(daily, rules, by=_STATION_KEY).select(
            *_STATION_KEY, "first_failure"
        )
        failed_stations = stage(
            validation_results.filter(F.col("first_failure").isNotNull())
        )

        monthly = rollup_subtotals_to_monthly(subtotals, by=_STATION_KEY)
        target.table(QUARANTINE_TABLE).replace(
            daily.join(failed_stations, _STATION_KEY)
        )
        target.table(DAILY_TABLE).replace(
            daily.join(failed_stations, _STATION_KEY, "left_anti")
        )
        target.table(MONTHLY_TABLE).replace(
            monthly.join(failed_stations, _STATION_KEY, "left_anti")
        )


def _compute_imputed_subtotals(readings: DataFrame) -> DataFrame:
    """Aggregate by day before imputing, so fill values are joined to subtotals instead of readings."""
    parsed = nullify_missing(with_instant(readings, "formatted_date"))
    raw_subtotals = stage(compute_daily_subtotals(parsed, _STATION_KEY, untimed=True))
    station_fill_values = compute_group_fill_values(
        readings, CONDITIONS, _STATION_KEY, counts=raw_subtotals
    )
    station_fill_values = stage(
        station_fill_values.select(*_STATION_KEY, F.struct(*CONDITIONS).alias("fill"))
    )
    joined = raw_subtotals.filter(F.col("day").isNotNull()).join(
        station_fill_values, _STATION_KEY
    )
    fill_values = {name: F.col("fill")[name] for name in CONDITIONS}
    return impute_daily_subtotals(joined, fill_values).drop("fill")
