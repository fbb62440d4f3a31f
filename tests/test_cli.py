import pytest

from skyledger import cli
from skyledger.plans.etl import DAILY_TABLE, Target
from skyledger.sources.tables import FolderTable
from skyledger.streaming import running, watch
from tests.building import (
    csv_text,
    make_dataframe,
    make_reading,
    write_network,
    make_zip,
)

INVALID_HIGH_WIND_READING = make_reading(
    1, "2024-05-31 12:00:00", wind_speed_kmh=80.0, humidity=55.0
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_shows_and_saves_queries(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "wind_rose: Each station's wind" in capsys.readouterr().out

    query_args = ["query", "global_mode", "--data", small_dir]
    assert cli.main(query_args) == 0
    assert "precip_type" in capsys.readouterr().out
    for fmt in ("csv", "parquet"):
        assert (
            cli.main([*query_args, "--output", str(tmp_path / fmt), "--format", fmt])
            == 0
        )
        assert spark.read.load(str(tmp_path / fmt), fmt, header=True).count() == 1


def test_stations_command_loads_daily_table(spark, tmp_path):
    data_dir = write_network(
        tmp_path / "data", readings=[make_reading(1, "2023-01-01 00:00:00")]
    )
    assert cli.main(["stations", "--data", data_dir, "--target", str(tmp_path)]) == 0
    assert Target(spark, str(tmp_path)).table(DAILY_TABLE).read().count() == 1


@pytest.mark.parametrize(
    "name, table, rows",
    [("archives", "records", 1), ("clean", "cleaned", 1), ("quality", "quality", 4)],
)
def test_stream_command_writes_output_table(
    spark, small_dir, tmp_path, name, table, rows
):
    make_dataframe(spark, [INVALID_HIGH_WIND_READING]).write.parquet(
        str(tmp_path / "feed")
    )
    (tmp_path / "7.zip").write_bytes(
        make_zip({"a.csv": csv_text([INVALID_HIGH_WIND_READING])})
    )
    source = tmp_path if name == "archives" else tmp_path / "feed"
    path_args = [
        "--source",
        str(source),
        "--target",
        f"{tmp_path}/_live",
        "--data",
        small_dir,
    ]
    assert cli.main(["stream", name, *path_args]) == 0
    assert FolderTable(spark, f"{tmp_path}/_live/tables/{table}").read().count() == rows


def test_quality_stream_requires_data_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream", "quality", "--source", "feed", "--target", "live"])
    assert "needs --data" in capsys.readouterr().err


def test_running_stream_picks_up_new_files(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    gales = watch.episode_table(spark, str(tmp_path / "gales"))
    make_dataframe(spark, [INVALID_HIGH_WIND_READING]).write.parquet(feed_dir)
    job = watch.track_gales(
        running.read_feed(spark, feed_dir, max_batch_bytes=10**6), gales
    )
    query = running.run_continuously(
        spark, job, str(tmp_path / "progress"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        later_reading = {
            **INVALID_HIGH_WIND_READING,
            "formatted_date": "2024-05-31 15:00:00",
        }
        make_dataframe(spark, [later_reading]).write.mode("append").parquet(feed_dir)
        # The first call may return on a directory listing that started before the write.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row.readings for row in gales.read().collect()] == [2]
