"""Test neighbour searches on dense station networks against brute-force, all-pairs SQL."""

import random
import re
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from skyledger.monitoring.neighbours import replicate_readings_to_pools
from skyledger.operators.components import connected_components
from skyledger.queries.catalog import all_queries, expected_sql
from tests.building import make_dataframe, make_reading, make_station, write_network
from tests.comparing import assert_same_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dense station network and return its data directory.

    A wide region across the antimeridian contains a tight cluster and a group of co-located
    stations. The network also has a distant, isolated cluster and a few stations at the poles.
    """
    rng = random.Random(4)

    def sample_point_near(
        latitude: float, longitude: float, max_offset_deg: float
    ) -> tuple[float, float]:
        unwrapped_longitude = longitude + rng.uniform(-max_offset_deg, max_offset_deg)
        return (
            latitude + rng.uniform(-max_offset_deg, max_offset_deg),
            (unwrapped_longitude + 180) % 360 - 180,
        )

    locations = [sample_point_near(-17, 180, 1.0) for _ in range(120)]
    locations += [sample_point_near(-17.2, 179.8, 0.05) for _ in range(60)] + [
        (-16.8, -179.9)
    ] * 50
    locations += [(90.0, 0.0), (89.8, 170.0), (89.7, -20.0), (-89.5, 180.0)]
    locations += [sample_point_near(40, 5, 0.02) for _ in range(20)]
    rng.shuffle(locations)
    stations = [
        make_station(index, *location) for index, location in enumerate(locations)
    ]
    readings = [
        make_reading(
            10 * index + hour,
            f"2023-01-01 0{hour}:00:00",
            index,
            temperature_c=None if rng.random() < null_rate else round(rng.gauss(20, 4)),
        )
        for index in range(len(locations))
        for hour, null_rate in enumerate([0.1, 0.5, 0.97])
    ]
    gale_readings = [
        make_reading(
            10_000 + index,
            datetime(2023, 2, 1) + timedelta(minutes=30 * rng.randrange(400)),
            rng.randrange(len(locations)),
            wind_speed_kmh=rng.choice([61.6, 70.0, 90.0]),
        )
        for index in range(600)
    ]
    readings += gale_readings
    return write_network(
        tmp_path_factory.mktemp("crowded"), stations=stations, readings=readings
    )


def count_pooled_readings(spark, stations: list[dict]) -> int:
    readings_df = make_dataframe(
        spark, [make_reading(n, "2023-01-01 00:00:00", n) for n in range(len(stations))]
    )
    return replicate_readings_to_pools(
        readings_df, make_dataframe(spark, stations, "stations"), 50
    ).count()


def test_replicated_row_count_scales_linearly_with_station_count(spark):
    rng = random.Random(8)
    stations = [
        make_station(n, rng.uniform(45, 46.5), rng.uniform(8, 9.5)) for n in range(2000)
    ]
    assert count_pooled_readings(spark, stations) < 4.6 * count_pooled_readings(
        spark, stations[:500]
    )


def test_connected_components_handles_long_chains(spark):
    nodes = list(range(120))
    random.Random(6).shuffle(nodes)
    chains = [nodes[:100], nodes[100:118], nodes[118:]]
    edges = [{"a": a, "b": b} for chain in chains for a, b in zip(chain, chain[1:])]
    components_df = connected_components(
        spark.createDataFrame(pa.Table.from_pylist(edges))
    )
    assert_same_rows(
        components_df,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def measure_max_shuffle_ratio(spark, query_name: str, folder, capsys) -> float:
    """Run a query on daily readings and return its largest shuffle's row count per input reading."""
    stations = [make_station(n, 45 + n // 3 * 0.35, 8 + n % 3 * 0.5) for n in range(9)]
    readings = [
        make_reading(
            100 * n + day,
            datetime(2023, 1, 1) + timedelta(day),
            n,
            temperature_c=n * day % 17,
        )
        for n in range(9)
        for day in range(100)
    ]
    data_dir = write_network(folder, stations=stations, readings=readings)
    result_df = all_queries()[query_name](spark, data_dir)
    assert_same_rows(
        result_df.collect(), fetch_sql_rows(expected_sql()[query_name], data_dir)
    )
    result_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    return max(map(float, shuffle_row_counts)) / len(readings)


def test_readings_are_replicated_to_pools_after_shuffle(spark, tmp_path, capsys):
    assert (
        measure_max_shuffle_ratio(
            spark, "neighbour_temperature_check", tmp_path, capsys
        )
        <= 1
    )


def test_daily_means_are_replicated_to_grid_cells_after_shuffle(
    spark, tmp_path, capsys
):
    assert (
        measure_max_shuffle_ratio(spark, "gridded_daily_temperature", tmp_path, capsys)
        <= 1
    )
