"""Profiling of published tables for post-load validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructField

from skyledger.functions.values import column_named

COLUMN_SUMMARY_SCHEMA = (
    "position int, column_name string, data_type string, row_count bigint, "
    "mean_value double, min_text string, max_text string"
)


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return one ``COLUMN_SUMMARY_SCHEMA`` row per column, computed in a single pass.

    Numeric columns get a mean; string and date columns get a min and max. Positions are 1-based.
    """

    def build_summary(position: int, field: StructField) -> Column:
        value = column_named(field.name)
        data_type = field.dataType
        null_value = F.lit(None)
        numeric_value = (
            value if isinstance(data_type, NumericType) else null_value
        ).cast("double")
        text_value = (
            value if isinstance(data_type, StringType | DateType) else null_value
        ).cast("string")
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(data_type.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.avg(numeric_value).alias("mean_value"),
            F.min(text_value).alias("min_text"),
            F.max(text_value).alias("max_text"),
        )

    summaries = [
        build_summary(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))
