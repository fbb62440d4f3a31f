"""Row-level validation and quarantine for all raw readings, not just the first of each day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.lookup import lookup_join
from skyledger.operators.readings import with_instant
from skyledger.operators.validation import Rule, any_missing, range_rule
from skyledger.schema import CONDITIONS, HUMIDITY_LIMITS, TEMPERATURE_LIMITS
from skyledger.sources.tables import Table

READING_RULES = (
    Rule("unknown_station", lambda df: df["registered"].isNull()),
    Rule("bad_time", lambda df: df["instant"].isNull()),
    Rule("missing_value", lambda df: any_missing(df, CONDITIONS)),
    range_rule("temperature_range", "temperature_c", *TEMPERATURE_LIMITS),
    range_rule("humidity_range", "humidity", *HUMIDITY_LIMITS),
)


def with_rejection_reasons(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with the comma-separated names of violated rules, or null if valid."""
    station_lookup = stations.select("station_id", F.lit(True).alias("registered"))
    joined = with_instant(
        lookup_join(readings, station_lookup, ["station_id"], spread_by="obs_id")
    )
    reasons = F.concat_ws(
        ",", *[F.when(rule.is_broken(joined), rule.name) for rule in READING_RULES]
    )
    return joined.select(
        *readings.columns, F.nullif(reasons, F.lit("")).alias("reasons")
    )


def split_readings(
    readings: DataFrame,
    stations: DataFrame,
    accepted_table: Table,
    quarantine_table: Table,
) -> None:
    """Overwrite ``accepted_table`` with the valid rows and ``quarantine_table`` with the rest.

    Rejected rows are deduplicated and keep their raw values, plus ``reasons`` and a ``copies`` count.
    """
    validated = with_rejection_reasons(readings, stations)
    rejected = validated.filter(F.col("reasons").isNotNull())
    quarantine_table.replace(
        rejected.groupBy(validated.columns).agg(F.count("*").alias("copies"))
    )
    accepted_table.replace(validated.filter(F.col("reasons").isNull()).drop("reasons"))
