"""Parse CSV text into typed records using each file's own header.

Spark's CSV reader maps columns by position and assumes one schema for all files. Data loggers
reorder, omit and add columns, so this module parses the text with built-in functions and
resolves each field by name against its file's header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from skyledger.functions.values import (
    DECIMAL_PATTERN,
    column_named,
    parse_decimal,
    parse_whole,
    token_to_null,
)
from skyledger.operators.readings import normalize_column_names
from skyledger.schema import RECORD_SCHEMA, SOURCE_HEADERS

_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers let the JVM match fields of any length without recursion.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
INFERRED_TYPES = {
    "empty": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}
_BIGINT_PATTERN = r"^[+-]?\d{1,18}\z"

MAX_COLUMNS = 1000


def parse_records(text_df: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Parse the CSV ``text`` column into one row per record, with the columns of ``schema``.

    Absent columns, missing-value tokens and values that fail to cast become null. An input row
    with no records yields one row with ``is_record`` set to false, which ``filter_records`` drops.
    """
    header_by_column = {name: header for header, name in SOURCE_HEADERS.items()}
    raw_df = extract_raw_fields(
        text_df, [header_by_column.get(name, name) for name in schema.names]
    )
    return normalize_column_names(raw_df).withColumns(
        {field.name: _cast_field(field) for field in schema}
    )


def filter_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("is_record").drop("is_record")


def extract_raw_fields(text_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Like ``parse_records``, but return a raw string column for each of ``headers``."""
    position_columns = {
        f"_place_{index}": (F.array_position("_header", header) - 1).cast("int")
        for index, header in enumerate(headers)
    }
    records_df = _explode_records(_split_header(text_df).withColumns(position_columns))
    return records_df.select(
        *text_df.drop("text").columns,
        "is_record",
        *[
            _unquote(F.get("_fields", position)).alias(name)
            for name, position in zip(headers, position_columns)
        ],
    )


def count_records(text: Column) -> Column:
    """Count the CSV records, excluding the header. Return 0 for null or empty text."""
    return F.greatest(F.size(_split_records(text)) - 1, F.lit(0)).cast("bigint")


def infer_column_types(text_df: DataFrame) -> DataFrame:
    """Return the inferred type, record count and missing-value count per file and ``header``.

    All columns other than ``text`` identify the file. For duplicate headers, the first is used.
    """
    file_key = text_df.drop("text").columns
    header_positions = F.transform(
        F.array_distinct("_header"),
        lambda header: F.struct(
            header.alias("header"),
            (F.array_position("_header", header) - 1).cast("int").alias("place"),
        ),
    )
    records_df = _explode_records(
        _split_header(text_df).withColumn("_columns", header_positions)
    )
    cells_df = records_df.select("*", F.inline_outer("_columns")).filter(
        F.col("header").isNotNull()
    )
    value = F.col("value")
    type_names = list(INFERRED_TYPES)
    type_rank = (
        F.when(value.isNull(), type_names.index("empty"))
        .when(value.rlike(_BIGINT_PATTERN), type_names.index("bigint"))
        .when(value.rlike(DECIMAL_PATTERN), type_names.index("double"))
        .otherwise(type_names.index("string"))
    )
    return (
        cells_df.withColumn("value", token_to_null(_unquote(F.get("_fields", "place"))))
        .groupBy(*file_key, "header")
        .agg(
            F.lit(type_names)[F.max(type_rank)].alias("inferred_type"),
            F.count_if("is_record").alias("records"),
            F.count_if(F.col("is_record") & value.isNull()).alias("missing_fields"),
        )
    )


def discover_schema(text_df: DataFrame) -> StructType:
    """Extend ``RECORD_SCHEMA`` with any extra CSV columns, each with its widest inferred type.

    Headers that match an existing name case-insensitively are skipped.
    """
    type_rank = F.array_position(F.lit(list(INFERRED_TYPES)), F.col("inferred_type"))
    widest_types_df = (
        infer_column_types(text_df)
        .groupBy("header")
        .agg(F.max_by("inferred_type", type_rank))
    )
    header_types = widest_types_df.take(MAX_COLUMNS + 1)
    if len(header_types) > MAX_COLUMNS:
        raise ValueError(
            f"Over {MAX_COLUMNS} different headers; do some files lack a header?"
        )

    fields = list(RECORD_SCHEMA.fields)
    used_names = {
        name.lower()
        for name in ("", *RECORD_SCHEMA.names, *SOURCE_HEADERS, *text_df.columns)
    }
    for header, type_name in sorted(header_types):
        if header.lower() not in used_names:
            used_names.add(header.lower())
            fields.append(StructField(header, INFERRED_TYPES[type_name]))
    return StructType(fields)


def _split_header(text_df: DataFrame) -> DataFrame:
    split_df = text_df.withColumn("_records", _split_records(F.col("text")))
    return split_df.withColumn(
        "_header", F.transform(_fields(F.get("_records", 0)), _unquote)
    )


def _explode_records(files_df: DataFrame) -> DataFrame:
    data_records = F.slice("_records", 2, F.size("_records"))
    records_df = files_df.withColumn("_record", F.explode_outer(data_records))
    record = F.col("_record")
    return records_df.withColumns(
        {"is_record": record.isNotNull(), "_fields": _fields(record)}
    )


def _split_records(text: Column) -> Column:
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(without_bom, F.lit(_RECORD_PATTERN), 0)


def _fields(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _cast_field(field: StructField) -> Column:
    text = column_named(field.name)
    match field.dataType.typeName():
        case "double":
            return parse_decimal(text)
        case "long":
            return parse_whole(text)
        case _:
            return token_to_null(text).try_cast(field.dataType)
