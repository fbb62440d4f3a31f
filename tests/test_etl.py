"""End-to-end ETL tests. Expected tables come from the reference SQL over stdlib-parsed records."""

import os
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from skyledger import cli, storage
from skyledger.operators.readings import nullify_missing
from skyledger.operators.validation import ValidationError
from skyledger.plans import etl
from skyledger.plans.reconciliation import HISTORY_TABLE, MISSING_KEY_TABLE
from skyledger.queries import cleaning, jobs, rollups
from skyledger.queries.catalog import expected_sql, with_shared_tables
from skyledger.schema import SOURCE_HEADERS
from skyledger.sources.csv_export import read_export
from tests.building import (
    parse_zip_members,
    csv_text,
    files_in,
    make_reading,
    parse_csv_text,
    read_parquet_rows,
    write_network,
    make_zip,
)
from tests.comparing import assert_matches_sql, assert_same_rows

SQL = expected_sql()
DAILY_WITH_ID_SQL = SQL["table_create"]
MONTHLY_WITH_ID_SQL = f"""
    SELECT row_number() OVER (ORDER BY month) AS id, * FROM ({SQL["monthly_weather"]})
"""
EXPECTED = {
    "weather_etl": MONTHLY_WITH_ID_SQL,
    "weather_etl_append": f"""
        FROM ({DAILY_WITH_ID_SQL})
        UNION ALL SELECT * REPLACE (id + count(*) OVER () AS id) FROM ({DAILY_WITH_ID_SQL})
    """,
    "weather_etl_restart": f"""
        SELECT months.*, count(*) AS daily_rows, min(days.id) AS first_daily_id
        FROM ({MONTHLY_WITH_ID_SQL}) AS months
        JOIN ({DAILY_WITH_ID_SQL}) AS days ON strftime(formatted_date, '%Y-%m') = month
        GROUP BY ALL
    """,
    "weather_etl_replace": SQL["monthly_weather_plain"],
    "weather_etl_export": with_shared_tables("""
        SELECT * EXCLUDE (scope, owner)
        FROM (SELECT day AS formatted_date FROM calendar_days)
        LEFT JOIN (FROM daily_rows WHERE scope = 'distinct') USING (formatted_date)
    """),
}

TWO_DAY_READINGS = [
    make_reading(1, "2023-01-31 10:00:00"),
    make_reading(2, "2023-02-01 10:00:00"),
]


@pytest.fixture
def source(tmp_path) -> Path:
    folder = tmp_path / "source"
    folder.mkdir()
    (folder / "1.zip").write_bytes(make_zip({"a.csv": csv_text(TWO_DAY_READINGS)}))
    return folder


@pytest.fixture
def target(spark, tmp_path) -> etl.Target:
    return etl.Target(spark, str(tmp_path / "target"))


@pytest.mark.parametrize("name", EXPECTED)
def test_jobs_match_reference_sql_on_edge_cases(spark, odd_dir, tmp_path, name):
    archives = read_parquet_rows(odd_dir, "archives")
    members = {
        row["delivery_id"]: parse_zip_members(row["zip_bytes"]) for row in archives
    }
    records = [
        row for entries in members.values() for _, rows in entries or [] for row in rows
    ]
    if name == "weather_etl_replace":
        for file in read_parquet_rows(odd_dir, "csv_files"):
            if members.get(file["delivery_id"]) is None:
                records += parse_csv_text(file["csv_text"])

    reference_dir = write_network(tmp_path / "records", readings=records)
    assert (
        assert_matches_sql(
            getattr(jobs, name)(spark, odd_dir), EXPECTED[name], reference_dir
        )
        > 0
    )


@pytest.mark.parametrize("job", [etl.run_append, etl.run_replace, etl.run_export])
def test_job_raises_without_deliveries(job, target, tmp_path):
    (tmp_path / "notes.txt").write_text("nothing came today")
    for folder in (tmp_path, tmp_path / "absent"):
        with pytest.raises(etl.NoDeliveriesError):
            job(str(folder), target)
    assert not Path(target.folder).exists()


def test_strict_validation_failure_writes_exports_but_skips_load(source, target):
    invalid_reading = make_reading(3, "2023-02-02 00:00:00", humidity=55)
    (source / "2.zip").write_bytes(make_zip({"b.csv": csv_text([invalid_reading])}))
    (source / "3.zip").write_bytes(b"not an archive")

    with pytest.raises(ValidationError, match="humidity"):
        etl.run_append(str(source), target)
    assert (
        not target.table(etl.DAILY_TABLE).exists()
        and not target.table(etl.MONTHLY_TABLE).exists()
    )
    for name in (etl.CLEANED_TABLE, etl.DAILY_TABLE, etl.MONTHLY_TABLE):
        assert files_in(target.export_folder(name))
    assert [
        row.delivery_id
        for row in target.table(etl.UNREADABLE_ARCHIVES_TABLE).read().collect()
    ] == [3]


def test_lenient_validation_failure_leaves_tables_unchanged(source, target):
    assert etl.run_replace(str(source), target).status == "passed"
    table_dirs = [
        f"{target.folder}/tables/{name}"
        for name in (etl.DAILY_TABLE, etl.MONTHLY_TABLE)
    ]
    files_before = list(map(files_in, table_dirs))

    (source / "2.csv").write_text(
        csv_text([make_reading(3, "2023-03-01 00:00:00", temperature_c=85)])
    )
    assert etl.run_replace(str(source), target).status == "failed"
    assert all(files_before) and list(map(files_in, table_dirs)) == files_before


def test_run_resumes_after_crash_between_load_and_marker_write(
    source, target, monkeypatch
):
    write_marker = storage.write_marker

    def crash_after_daily_load(spark, path, text):
        if path.endswith("load_daily.done"):
            raise KeyboardInterrupt
        write_marker(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_marker", crash_after_daily_load)
        etl.run_append(str(source), target, run_name="night")
    assert not target.table(etl.MONTHLY_TABLE).exists()
    files_after_crash = files_in(target.folder)

    # Files that arrive between the crash and the resume belong to the next run.
    (source / "2.zip").write_bytes(
        make_zip({"b.csv": csv_text([make_reading(3, "2023-09-09 00:00:00")])})
    )
    etl.run_append(str(source), target, run_name="night")
    files_after_resume = files_in(target.folder)
    assert files_after_crash.items() <= files_after_resume.items()
    for name in (etl.DAILY_TABLE, etl.MONTHLY_TABLE):
        assert_same_rows(target.table(name).read().select("id"), [(1,), (2,)])

    etl.run_append(str(source), target, run_name="night")
    assert files_in(target.folder) == files_after_resume


def test_run_resumes_without_shared_folder(
    spark, source, target, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "expiring"))
        etl.run_append(str(source), target, run_name="night", stop_after="extract")
    assert not files_in(tmp_path / "expiring")
    etl.run_append(
        str(tmp_path / "nowhere"), target, run_name="night", stop_after="load_daily"
    )
    assert target.table(etl.DAILY_TABLE).read().count() == 2


@pytest.mark.parametrize("job", [etl.run_append, etl.run_replace, etl.run_export])
def test_completed_job_cleans_up_staged_files(spark, source, target, job):
    def list_staged_files() -> set[str]:
        folders = os.walk(storage.shared_folder(spark).removeprefix("file:"))
        return {f"{folder}/{name}" for folder, _, names in folders for name in names}

    files_before = list_staged_files()
    job(str(source), target)
    assert list_staged_files() <= files_before
    assert not [path for path in files_in(target.folder) if "/records-" in path]


def test_custom_time_formats_in_strict_and_lenient_mode(
    spark, tmp_path, target, monkeypatch, caplog
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    valid = ["2023-01-31", " 01/02/2023 23:59 "]
    invalid = [
        "1/2/2023 10:00",
        "2023-02-30",
        "2023-03-01 10:00:00",
        "01/03/2023 24:00",
        "0000-01-01",
    ]
    rows = [
        make_reading(obs_id, time)
        for obs_id, time in enumerate([*valid, *invalid, None])
    ]
    (tmp_path / "1.csv").write_text(csv_text(rows))
    command = [
        "append",
        "--plain",
        "--source",
        str(tmp_path),
        "--target",
        target.folder,
    ]
    command += ["--time-format", "yyyy-MM-dd", "--time-format", "dd/MM/yyyy HH:mm"]

    assert cli.main([*command, "--strict-times"]) == 1
    assert "5 records have a bad time, such as '0000-01-01'" in caplog.text
    assert not files_in(target.folder)
    assert cli.main(command) == 0
    daily_df = target.table(etl.DAILY_TABLE).read().select("id", "formatted_date")
    assert_same_rows(daily_df, [(1, date(2023, 1, 31)), (2, date(2023, 2, 1))])


def test_catalog_tables_match_declared_schema(spark, tmp_path):
    archive = {
        "delivery_id": 1,
        "zip_bytes": make_zip({"a.csv": csv_text(TWO_DAY_READINGS)}),
    }
    result = jobs.weather_etl_catalog(
        spark, write_network(tmp_path, archives=[archive])
    ).collect()
    assert Counter((row.mode, row.table_name, row.row_count) for row in result) == {
        ("append", etl.DAILY_TABLE, 4): 13,
        ("append", etl.MONTHLY_TABLE, 4): 8,
        ("replace", etl.DAILY_TABLE, 2): 12,
        ("replace", etl.MONTHLY_TABLE, 2): 8,
    }
    assert sorted(result)[:2] == [
        ("append", etl.DAILY_TABLE, 1, "id", "bigint", 4, 2.5, None, None),
        (
            "append",
            etl.DAILY_TABLE,
            2,
            "formatted_date",
            "date",
            4,
            None,
            "2023-01-31",
            "2023-02-01",
        ),
    ]


def test_reconcile_fills_missing_values_across_sources(
    spark, source, target, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    feed_rows = [
        make_reading(7, "2023-01-31 10:00:00", temperature_c=3.0),
        make_reading(
            8,
            "2023-01-31 11:00:00+01:00",
            temperature_c=11.0,
            humidity=55,
            precip_type="NA",
        ),
        make_reading(9, "soon"),
    ]
    csv_rows = [
        make_reading(None, "2023-02-01 10:00:00", temperature_c=10.0),
        make_reading(1, "2023-02-01 10:00:00", temperature_c=11.5),
        make_reading(None, "2023-02-02 10:00:00", temperature_c=85.0, precip_type=None),
        make_reading(2, "2023-02-02 10:00:00", station_id=None),
    ]
    (source / "1.csv").write_text(csv_text(csv_rows))
    (source / "2.zip").write_bytes(b"")
    path_args = [
        "--source",
        str(source),
        "--data",
        write_network(tmp_path / "data", readings=feed_rows),
    ]
    assert cli.main(["reconcile", *path_args, "--target", target.folder]) == 0

    columns = [
        "instant",
        "precip_type",
        "temperature_c",
        "humidity",
        "sources",
        "conflict",
    ]
    assert_same_rows(
        target.table(HISTORY_TABLE).read().select(columns),
        [
            (datetime(2023, 1, 31, 10), "rain", 11.0, 0.5, "feed,archive", False),
            (datetime(2023, 2, 1, 10), "rain", 10.0, 0.5, "archive,file", True),
            (datetime(2023, 2, 2, 10), None, None, 0.5, "file", False),
        ],
    )
    missing_key_df = target.table(MISSING_KEY_TABLE).read().select("source", "obs_id")
    assert_same_rows(missing_key_df, [("feed", 9), ("file", 2)])
    assert_same_rows(
        target.table(etl.UNREADABLE_ARCHIVES_TABLE).read().select("delivery_id"), [(2,)]
    )


@pytest.mark.parametrize(
    "topic, name",
    [
        (cleaning, "clean_weather"),
        (rollups, "daily_weather"),
        (rollups, "monthly_weather"),
    ],
)
def test_query_exports_round_trip(spark, odd_dir, tmp_path, monkeypatch, topic, name):
    monkeypatch.setattr(topic, "scratch_folder", lambda *_: str(tmp_path))
    result = getattr(topic, name)(spark, odd_dir)
    exported = read_export(spark, str(tmp_path), result.schema)
    assert_same_rows(exported, nullify_missing(result, result.columns))


def test_rejects_path_traversal_in_run_name(source, target):
    with pytest.raises(ValueError, match="folder name"):
        etl.run_append(str(source), target, run_name="../elsewhere")


def test_cli_all_columns_option_preserves_extra_columns(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rows = [
        {**TWO_DAY_READINGS[0], "Sky": sky, "Cover (approx.)": 1}
        for sky in ("Clear", "Fog", "Fog")
    ]
    columns = [*SOURCE_HEADERS.values(), "Sky", "Cover (approx.)"]
    other_csv = csv_text(
        [{**TWO_DAY_READINGS[1], "Cover (approx.)": 0.5}],
        [*columns, "HUMIDITY", "error"],
    )
    (tmp_path / "all.zip").write_bytes(
        make_zip({"a.csv": csv_text(rows, columns), "b.csv": other_csv})
    )

    path_args = ["--source", str(tmp_path), "--target", target.folder]
    assert cli.main(["export", "--all-columns", *path_args]) == 0
    cleaned_df = spark.read.csv(target.export_folder(etl.CLEANED_TABLE), header=True)
    extra_cols_df = cleaned_df.select("Sky", "`Cover (approx.)`")
    assert_same_rows(extra_cols_df, [("Clear", "1.0"), ("Fog", "1.0"), (None, "0.5")])
    monthly_df = spark.read.csv(target.export_folder(etl.MONTHLY_TABLE), header=True)
    assert [row[:3] for row in monthly_df.collect()] == [
        ("2023", "1", "10.0"),
        ("2023", "2", "10.0"),
    ]


def test_cli_loads_catalog_tables(spark, source, target, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    spark.sql("CREATE DATABASE weather")
    options = ["--target", target.folder, "--database", "weather"]
    assert cli.main(["append", "--source", str(source / "absent"), *options]) == 1
    assert cli.main(["append", "--source", str(source), *options]) == 0
    monthly_df = spark.sql("SELECT id, month FROM weather.monthly_weather")
    assert_same_rows(monthly_df, [(1, "2023-01"), (2, "2023-02")])


def test_small_archives_are_packed_into_few_partitions(spark, source, tmp_path):
    for delivery_id in range(2, 201):
        (source / f"{delivery_id}.zip").write_bytes(
            make_zip({"a.csv": csv_text(TWO_DAY_READINGS)})
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    etl.run_append(
        str(source), etl.Target(session, str(tmp_path / "out")), stop_after="extract"
    )

    staged_files = [
        str(path) for path in (tmp_path / "out" / "runs").rglob("*.parquet")
    ]
    assert len(staged_files) <= 3
    assert spark.read.parquet(*staged_files).filter("is_record").count() == 400
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None
