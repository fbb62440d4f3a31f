"""Table loading helpers for assigning sequential IDs and validating data before it is written."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.operators.numbering import with_row_number
from skyledger.operators.validation import (
    LENIENT_RULES,
    STRICT_RULES,
    Rule,
    ValidationResult,
    validate,
    validate_or_raise,
)
from skyledger.sources.tables import Table
from skyledger.storage import checkpoint, staging

log = logging.getLogger(__name__)


def with_id(schema: StructType) -> StructType:
    return StructType([StructField("id", LongType()), *schema.fields])


def append_with_ids(
    table: Table, df: DataFrame, order_by: Sequence[str], load: str | None = None
) -> None:
    """Append ``df`` with sequential IDs that continue from the table's maximum ID.

    A named load that is already in the table is skipped, making retries idempotent.
    """
    if load is not None and table.has_load(load):
        return
    max_id = table.read().agg(F.max("id")).first()[0] if table.exists() else None
    table.create(with_id(df.schema))
    with staging(df.sparkSession):
        table.append(with_row_number(df, order_by, "id", start=(max_id or 0) + 1), load)


def append_or_raise(
    table: Table, df: DataFrame, rules: Sequence[Rule] = STRICT_RULES
) -> ValidationResult:
    """Append ``df`` if it passes validation; otherwise raise ``ValidationError`` without writing."""
    with staging(df.sparkSession):
        df = checkpoint(df)
        result = validate_or_raise(df, rules)
        table.append(df)
    return result


def replace_or_skip(
    table: Table, df: DataFrame, rules: Sequence[Rule] = LENIENT_RULES
) -> ValidationResult:
    """Overwrite the table if ``df`` passes validation; otherwise leave it unchanged."""
    with staging(df.sparkSession):
        df = checkpoint(df)
        result = validate(df, rules)
        if result.passed:
            table.replace(df)
        else:
            log.warning("Load skipped; rows per broken rule: %s", result.broken_rows)
    return result
