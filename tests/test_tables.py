"""Test table storage, sequential ID assignment and pre-load validation."""

import uuid

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger.operators.validation import ValidationError, validate
from skyledger.plans.loading import append_or_raise, append_with_ids, replace_or_skip
from skyledger.plans.reruns import compact
from skyledger.sources.tables import CatalogTable, FolderTable
from tests.building import files_in
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda **columns: spark.createDataFrame(pa.table(columns))


@pytest.fixture
def folder_table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "table"))


@pytest.fixture(params=["folder", "catalog"])
def table(request, spark, folder_table):
    catalog_table = CatalogTable(spark, f"table_{uuid.uuid4().hex}")
    return folder_table if request.param == "folder" else catalog_table


def test_ids_are_sequential_across_loads_and_named_loads_are_idempotent(table, rows):
    assert not table.exists()
    append_with_ids(table, rows(month=["02", "01"], n=[20, 10]), ["month"], load="007")
    append_with_ids(table, rows(month=["02", "01"], n=[20, 10]), ["month"], load="007")
    append_with_ids(table, rows(month=["09"], n=[0]).limit(0), ["month"])
    append_with_ids(table, rows(n=[11], month=["01"]), ["month"])
    assert_same_rows(table.read(), [(1, "01", 10), (2, "02", 20), (3, "01", 11)])


@pytest.mark.parametrize("rows_arrived", [False, True])
def test_retrying_interrupted_catalog_load_writes_rows_exactly_once(
    spark, rows, monkeypatch, rows_arrived
):
    table = CatalogTable(spark, f"table_{uuid.uuid4().hex}")
    original_insert_into = DataFrameWriter.insertInto

    def interrupt_insert(writer, table_name):
        if rows_arrived:
            original_insert_into(writer, table_name)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "insertInto", interrupt_insert)
        append_with_ids(table, rows(month=["01"]), ["month"], load="night")
    append_with_ids(table, rows(month=["02"]), ["month"], load="day")
    append_with_ids(table, rows(month=["01"]), ["month"], load="night")
    expected_months = ["01", "02"] if rows_arrived else ["02", "01"]
    assert_same_rows(
        spark.sql(f"SELECT * FROM {table.name}"), enumerate(expected_months, start=1)
    )


def test_create_preserves_existing_rows_and_replace_changes_schema(table, rows):
    initial_df = rows(n=[1])
    table.create(initial_df.schema)
    assert table.read().dtypes == [("n", "bigint")] and table.read().isEmpty()
    table.append(initial_df)
    table.create(rows(other=["x"]).schema)
    with pytest.raises(ValueError, match="other"):
        table.append(rows(n=[1], other=["x"]))
    for _ in range(3):
        table.replace(table.read().withColumn("n", F.concat("n", F.lit("!"))))
    assert_same_rows(table.read(), [("1!!!",)])


@pytest.mark.parametrize("write", [FolderTable.append, FolderTable.replace])
def test_failed_write_preserves_existing_rows(spark, folder_table, write):
    folder_table.replace(spark.range(2))
    failing_column = (
        F.when(F.col("id") < 900, F.col("id"))
        .otherwise(F.raise_error("stopped"))
        .alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        write(folder_table, spark.range(1000, numPartitions=10).select(failing_column))
    assert_same_rows(folder_table.read(), [(0,), (1,)])


def test_upsert_and_partition_overwrite_preserve_unaffected_files(
    spark, tmp_path, rows
):
    table = FolderTable(spark, str(tmp_path), partition_by=F.col("month"))
    table.replace(
        rows(month=["01", "02", "02", "03"], key=[1, 2, 3, 4], n=[0, 0, 0, 0])
    )
    january_files = {
        path: mtime for path, mtime in files_in(tmp_path).items() if "part=01" in path
    }

    table.upsert(rows(month=["02", "04"], key=[3, 5], n=[1, 1]), ["month", "key"])
    table.replace_partitions(
        rows(month=["04"], key=[6], n=[2]), also_empty=["03", "04"]
    )
    assert_same_rows(
        table.read(), [("01", 1, 0), ("02", 2, 0), ("02", 3, 1), ("04", 6, 2)]
    )
    assert january_files and january_files.items() <= files_in(tmp_path).items()


def test_compaction_is_idempotent(folder_table, rows):
    append_with_ids(folder_table, rows(day=[1, 2], readings=[5, 5]), ["day"])
    append_with_ids(folder_table, rows(day=[1, 2, 3], readings=[5, 6, 1]), ["day"])
    for _ in range(2):
        compact(folder_table, ["day"], watch="readings")
        expected = [(3, 1, 5, 2, False), (4, 2, 6, 2, True), (5, 3, 1, 1, False)]
        assert_same_rows(folder_table.read(), expected)


@pytest.mark.parametrize(
    "temperatures, humidities, failure",
    [
        ([-80.0, 80.0], [0.0, 1.0], None),
        ([80.01, None], [2.0, 1.0], "missing"),
        ([float("nan"), 0.0], [0.0, 1.0], "missing"),
        ([-80.01, 0.0], [2.0, 1.0], "temperature"),
        ([0.0, 0.0], [-0.01, 1.01], "humidity"),
    ],
)
def test_validate_reports_first_failed_rule(rows, temperatures, humidities, failure):
    daily_df = rows(
        temperature_c=temperatures, humidity=humidities, avg_temperature_c=[200.0, 0.0]
    )
    assert validate(daily_df).first_failure == failure
    assert validate(daily_df.limit(0)).passed


def test_append_or_raise_rejects_invalid_data_without_writing(folder_table, rows):
    with pytest.raises(ValidationError, match="1 of 1 rows break rule 'humidity'"):
        append_or_raise(folder_table, rows(temperature_c=[1.0], humidity=[55.0]))
    assert not folder_table.exists()
    assert append_or_raise(
        folder_table, rows(temperature_c=[1.0], humidity=[0.5])
    ).passed
    assert_same_rows(folder_table.read(), [(1.0, 0.5)])


def test_replace_or_skip_preserves_table_when_validation_fails(folder_table, rows):
    high_humidity_df = rows(temperature_c=[1.0], humidity=[55.0])
    high_temperature_df = rows(temperature_c=[99.0])
    assert replace_or_skip(folder_table, high_humidity_df).status == "passed"
    assert replace_or_skip(folder_table, high_temperature_df).status == "failed"
    assert_same_rows(folder_table.read(), high_humidity_df)
