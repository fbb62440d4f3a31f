import math
import random
import re
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.functions import time, values, wind
from skyledger.schema import MISSING_TOKENS, WIND_CLASSES
from tests.building import from_arrow
from tests.comparing import collect_rows

NAN = float("nan")


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, inputs: list) -> list:
        df = from_arrow(spark, pa.table({"input": inputs}))
        return [
            output for (output,) in collect_rows(df.select(column_fn(F.col("input"))))
        ]

    return evaluate


def test_parse_instant_applies_offsets_and_defaults_to_utc(apply):
    cases = {
        "2023-07-09 02:00:00.000 +0200": datetime(2023, 7, 9, 0),
        "2023-07-09 02:00:00.000 +0100": datetime(2023, 7, 9, 1),
        "2020-01-01 00:00:00+01:00": datetime(2019, 12, 31, 23),
        "2020-01-01T00:00:00.250 -0330": datetime(2020, 1, 1, 3, 30, 0, 250_000),
        "  2024-02-29T23:59:59 Z ": datetime(2024, 2, 29, 23, 59, 59),
        "9999-12-31 00:00:00.000 -1800": datetime(9999, 12, 31, 18),
        "1500-01-01 00:00:00.000 +0000": datetime(1500, 1, 1),
        # This time falls in a DST gap in the session time zone.
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    assert apply(time.parse_instant, list(cases)) == list(cases.values())


def test_parse_instant_matches_stdlib_on_fuzzed_timestamps(apply):
    pattern = re.compile(
        r" *(\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(?:\.\d{3})?)"
        r"(?: ?(?:Z|([+-])(\d\d):?([0-5]\d)))? *",
        re.ASCII,
    )

    def parse_with_stdlib(text: str) -> datetime | None:
        if not (match := pattern.fullmatch(text)):
            return None
        offset = timedelta(hours=int(match[3] or 0), minutes=int(match[4] or 0))
        try:
            local_time = datetime.fromisoformat(match[1])
        except ValueError:
            return None
        if offset > timedelta(hours=18):
            return None
        return local_time + offset if match[2] == "-" else local_time - offset

    # Synthetic inputs: valid timestamps with a few characters replaced, inserted or deleted.
    rng = random.Random(1)
    valid = [
        "2023-02-28 23:50:59.000 +1800",
        "2024-12-31T04:00:00-05:30",
        "2022-10-10 10:10:10",
    ]
    texts = ["0000-01-01 00:00:00.000 +0000", "-2020-01-01 00:00:00.00 +0000"]
    for _ in range(20_000):
        characters = list(rng.choice(valid))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(characters) + 1)
            replacement = rng.choices("0123456789 T:+-.Zzt\t\n٣", k=rng.randint(0, 1))
            characters[position : position + rng.randint(0, 1)] = replacement
        texts.append("".join(characters))
    assert dict(zip(texts, apply(time.parse_instant, texts))) == {
        t: parse_with_stdlib(t) for t in texts
    }


def test_strict_parsing_allows_missing_but_rejects_malformed_timestamps(apply):
    texts = ["2023-01-01 00:00:00", None, "null"]
    assert apply(time.parse_instant_strict, texts) == [datetime(2023, 1, 1), None, None]
    with pytest.raises(PySparkException, match="Malformed time: 2023-02-30"):
        apply(time.parse_instant_strict, [*texts, "2023-02-30 00:00:00"])


def test_add_zone_and_drop_zone_round_trip(apply):
    instants = [
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2023, 3, 12, 2, 30),
        datetime.max,
    ]
    assert (
        apply(lambda instant: time.drop_zone(time.add_zone(instant)), instants)
        == instants
    )


def test_wind_class_upper_bounds_are_inclusive(apply):
    labels = list(WIND_CLASSES)
    bounds = list(WIND_CLASSES.values())
    assert apply(wind.wind_strength, bounds) == labels
    just_above = [math.nextafter(bound, math.inf) for bound in bounds[:-1]]
    assert apply(wind.wind_strength, just_above) == labels[1:]
    assert apply(wind.wind_strength, [-1.0, None, NAN]) == ["Calm", None, None]


def test_wind_sector_lower_bounds_are_inclusive(apply):
    bearings = [
        0.0,
        math.nextafter(22.5, 0),
        22.5,
        337.4,
        337.5,
        360.0,
        360.1,
        -1.0,
        NAN,
        None,
    ]
    assert apply(wind.wind_sector, bearings) == [
        "N",
        "N",
        "NE",
        "NW",
        "N",
        "N",
        *["unknown"] * 4,
    ]


def test_token_to_null_requires_exact_match(apply):
    non_tokens = ["Null", " NA", "null ", "none", "rain"]
    assert (
        apply(values.token_to_null, [*MISSING_TOKENS, *non_tokens])
        == [None] * 19 + non_tokens
    )


def test_range_check_accepts_bounds_and_missing_values(apply):
    numbers = [-80.0, 80.0, None, NAN, -80.01, 80.01]
    assert (
        apply(lambda n: values.is_out_of_range(n, -80, 80), numbers)
        == [False] * 4 + [True] * 2
    )


def test_numeric_parsers_return_null_for_invalid_input(apply):
    invalid = ["", " 1", "1\n", "12,5", "inf", "NaN", "1d", "0x1p3", ".", "1e"]
    valid = {"-1.": -1, "+.5": 0.5, "1E2": 100}
    assert apply(values.parse_decimal, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)
    integer_cases = {str(-(2**63)): -(2**63), "+007": 7, str(2**63): None, "7.0": None}
    assert apply(values.parse_whole, list(integer_cases)) == list(
        integer_cases.values()
    )
