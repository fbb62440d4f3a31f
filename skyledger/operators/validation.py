"""Data quality rules and validation at the table or group level."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import is_out_of_range
from skyledger.operators.readings import missing_to_null
from skyledger.schema import HUMIDITY_LIMITS, TEMPERATURE_LIMITS


@dataclass(frozen=True)
class Rule:
    """A named data quality check. ``is_broken`` returns a predicate matching the violating rows."""

    name: str
    is_broken: Callable[[DataFrame], Column]


def any_missing(rows: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with a missing value in any of ``columns`` (default: all)."""
    return reduce(
        operator.or_,
        [missing_to_null(rows, name).isNull() for name in columns or rows.columns],
    )


def range_rule(name: str, column: str, low: float, high: float) -> Rule:
    return Rule(name, lambda rows: is_out_of_range(rows[column], low, high))


NOT_MISSING = Rule("missing", any_missing)
TEMPERATURE_IN_RANGE = range_rule("temperature", "temperature_c", *TEMPERATURE_LIMITS)
HUMIDITY_IN_RANGE = range_rule("humidity", "humidity", *HUMIDITY_LIMITS)

LENIENT_RULES = (NOT_MISSING, TEMPERATURE_IN_RANGE)
STRICT_RULES = (NOT_MISSING, TEMPERATURE_IN_RANGE, HUMIDITY_IN_RANGE)


@dataclass(frozen=True)
class ValidationResult:
    """The number of rows checked and the violation count for each rule, in rule order."""

    rows: int
    broken_rows: dict[str, int]

    @property
    def first_failure(self) -> str | None:
        return next((name for name, count in self.broken_rows.items() if count), None)

    @property
    def passed(self) -> bool:
        return self.first_failure is None

    @property
    def status(self) -> str:
        return "passed" if self.passed else "failed"


class ValidationError(ValueError):
    """Validation failed. The message names the first failed rule; ``verdict`` has the full result."""

    def __init__(self, result: ValidationResult):
        rule_name = result.first_failure
        super().__init__(
            f"{result.broken_rows[rule_name]} of {result.rows} rows break rule '{rule_name}'"
        )
        self.verdict = result


def count_violations(
    rows: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``checked_rows``, ``<rule>_rows`` and ``first_failure`` per group in a single pass."""
    counts = rows.groupBy(*by).agg(
        F.count("*").alias("checked_rows"),
        *[
            F.count_if(rule.is_broken(rows)).alias(f"{rule.name}_rows")
            for rule in rules
        ],
    )
    failures = [F.when(F.col(f"{rule.name}_rows") > 0, rule.name) for rule in rules]
    return counts.withColumn(
        "first_failure", F.coalesce(*failures, F.lit(None).cast("string"))
    )


def validate(rows: DataFrame, rules: Sequence[Rule] = STRICT_RULES) -> ValidationResult:
    counts = count_violations(rows, rules).first()
    return ValidationResult(
        counts.checked_rows, {rule.name: counts[f"{rule.name}_rows"] for rule in rules}
    )


def validate_or_raise(
    rows: DataFrame, rules: Sequence[Rule] = STRICT_RULES
) -> ValidationResult:
    """Run ``validate`` and raise ``ValidationError`` if any rule fails."""
    result = validate(rows, rules)
    if not result.passed:
        raise ValidationError(result)
    return result
