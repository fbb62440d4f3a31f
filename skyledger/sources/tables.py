"""Tables backed by a Parquet folder or the session catalog. Each assumes a single writer."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import storage

# Partition column of a FolderTable. Holds either a load ID or a value derived from each row.
PARTITION_COLUMN = "part"

# CatalogTable properties: one per completed load ID, and one for the load in progress.
_LOADED_PROPERTY_PREFIX = "skyledger.loaded."
_LOADING_PROPERTY = "skyledger.loading"

# With one open writer per output partition, a task can skip sorting its rows before writing.
_CONCURRENT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class Table(Protocol):
    """Interface for a job's target table."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def create(self, schema: StructType) -> None:
        """Create an empty table with ``schema`` if the table does not exist."""

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows under an optional load ID, matching columns by name."""

    def has_load(self, load_id: str) -> bool:
        """Return whether rows were appended under ``load_id``."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""


class FolderTable:
    """A folder-backed Parquet table that remains readable after a failed write.

    Full overwrites alternate between ``side_a`` and ``side_b``, leaving the active version intact,
    and are committed by writing ``_table.json``. Appends and partition overwrites use Spark's
    commit protocol and modify the table only after every task has succeeded.

    Args:
        partition_by: Low-cardinality string expression, such as the month, by which rows are
            partitioned and later overwritten. If omitted, rows are partitioned by load ID.
        grouped_appends: Whether appended rows are already clustered into a few tasks per
            partition, so they can be written without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Column | None = None,
        grouped_appends: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.partition_by = partition_by
        self.grouped_appends = grouped_appends

    def exists(self) -> bool:
        return self._current() is not None

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without scanning the others."""
        location, schema = self._require()
        folders = (
            [location] if partitions is None else self._folders(location, partitions)
        )
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders).drop(PARTITION_COLUMN)

    def create(self, schema: StructType) -> None:
        if not self.exists():
            # Use side_b, because an interrupted initial overwrite may have left files in side_a.
            self._publish(1, schema)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows by column name. Reusing a load ID overwrites that load, avoiding duplicates."""
        if load_id is not None and self.partition_by is not None:
            raise ValueError(
                "A table that is partitioned by its rows cannot name its loads"
            )
        self.create(df.schema)
        location, schema = self._require()
        mode = "overwrite" if self.partition_by is None else "append"
        self._write(
            _conform(df, schema), location, mode, load_id, grouped=self.grouped_appends
        )

    def has_load(self, load_id: str) -> bool:
        return self.exists() and not self.read([load_id]).isEmpty()

    def replace(self, df: DataFrame, note: dict | None = None) -> None:
        """Overwrite the table's data and schema. ``df`` may be derived from this table.

        ``note`` is optional metadata committed with the new version.
        """
        current = self._current()
        version = 0 if current is None else current["version"] + 1
        self._write(df, self._side(version), "overwrite", scope="static")
        self._publish(version, df.schema, note)

    def note(self) -> dict:
        """Return the metadata from the last ``replace``, or ``{}`` if it or the table is missing."""
        return (self._current() or {}).get("note") or {}

    def partitions(self) -> list[str]:
        """List the table's partition values."""
        names = storage.list_names(
            self.spark, self._require()[0], f"{PARTITION_COLUMN}=*"
        )
        return [unquote(name.partition("=")[2]) for name in names]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def replace_partitions(self, df: DataFrame, also_empty: Sequence[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions' files untouched.

        Partitions listed in ``also_empty`` are truncated even if they receive no new rows.
        """
        location, schema = self._require()
        df = _conform(df, schema)
        if also_empty:
            df = storage.checkpoint(df)
            for folder in self._folders(
                location, set(also_empty) - set(self.partitions_of(df))
            ):
                df.limit(0).write.mode("overwrite").parquet(folder)
        self._write(df, location, "overwrite")

    def amend_partitions(self, unchanged_df: DataFrame, changed_df: DataFrame) -> None:
        """Overwrite the affected partitions with the union of ``unchanged_df`` and ``changed_df``.

        Unchanged rows come directly from their partition files, so only changed rows are shuffled.
        """
        location, schema = self._require()
        rebalanced_df = (
            changed_df.withColumn(PARTITION_COLUMN, self.partition_by)
            .hint("rebalance", PARTITION_COLUMN)
            .drop(PARTITION_COLUMN)
        )
        df = _conform(unchanged_df.unionByName(rebalanced_df), schema)
        self._write(df, location, "overwrite", grouped=True)

    def revise_once(
        self, change_id: str, compute: Callable[[], tuple[DataFrame, list[str]]]
    ) -> None:
        """Overwrite partitions exactly once with the rows ``compute`` derives from this table.

        The result is written to a journal first. If the job fails after that, retrying the same
        ``change_id`` replays the journal instead of recomputing from partially updated data.
        """
        journal = FolderTable(self.spark, f"{self.folder}/journal")
        if journal.note().get("change") != change_id:
            df, partitions = compute()
            journal.replace(df, {"change": change_id, "partitions": partitions})
        self.replace_partitions(journal.read(), also_empty=journal.note()["partitions"])

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows that match on non-null ``keys``.

        If ``partition_by`` is set, only the affected partitions are read and rewritten, so the
        keys must determine the partition value.
        """
        if not self.exists():
            self.replace(df)
            return
        df = storage.checkpoint(df)

        def merge_with(existing_df: DataFrame) -> DataFrame:
            return df.unionByName(existing_df.join(df, list(keys), "left_anti"))

        if self.partition_by is None:
            if not df.isEmpty():
                self.replace(merge_with(self.read()).hint("rebalance"))
        elif partitions := self.partitions_of(df):
            self.replace_partitions(merge_with(self.read(partitions)))

    def _write(
        self,
        df: DataFrame,
        location: str,
        mode: str,
        load_id: str | None = None,
        scope: str = "dynamic",
        grouped: bool = False,
    ) -> None:
        if self.partition_by is None:
            output_df = _with_load_partition(df, load_id)
            settings = {}
        else:
            output_df = df.withColumn(PARTITION_COLUMN, self.partition_by)
            settings = _CONCURRENT_WRITE_SETTINGS
            # Rebalance to avoid small files while still spreading skewed partitions across tasks.
            output_df = (
                output_df if grouped else output_df.hint("rebalance", PARTITION_COLUMN)
            )
        writer = output_df.write.mode(mode).option("partitionOverwriteMode", scope)
        with storage.default_settings(df.sparkSession, settings):
            writer.partitionBy(PARTITION_COLUMN).parquet(location)

    def _folders(self, location: str, partitions: Collection[str]) -> list[str]:
        """Return the paths of the given partitions, skipping any that do not exist."""
        names = storage.list_names(self.spark, location, f"{PARTITION_COLUMN}=*")
        return [
            f"{location}/{name}"
            for name in names
            if unquote(name.partition("=")[2]) in partitions
        ]

    def _side(self, version: int) -> str:
        return f"{self.folder}/side_{'ab'[version % 2]}"

    def _publish(
        self, version: int, schema: StructType, note: dict | None = None
    ) -> None:
        marker = {
            "version": version,
            "schema": schema.toNullable().jsonValue(),
            "note": note,
        }
        storage.write_marker(
            self.spark, f"{self._side(version)}/_table.json", json.dumps(marker)
        )

    def _current(self) -> dict | None:
        markers = [
            storage.read_marker(self.spark, f"{self._side(n)}/_table.json")
            for n in (0, 1)
        ]
        commits = [json.loads(marker) for marker in markers if marker]
        return max(commits, key=lambda commit: commit["version"], default=None)

    def _require(self) -> tuple[str, StructType]:
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"There is no table in {self.folder}")
        return self._side(current["version"]), StructType.fromJson(current["schema"])


class CatalogTable:
    """A catalog table that can be queried by name in SQL and has no extra metadata columns.

    Load IDs are tracked in the table properties. Write guarantees depend on the catalog.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def create(self, schema: StructType) -> None:
        empty_dataframe(self.spark, schema).write.mode("ignore").saveAsTable(self.name)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        self.create(df.schema)
        df = _conform(df, self.read().schema)
        self._settle()
        if load_id is not None:
            self._set({_LOADING_PROPERTY: json.dumps([load_id, self.read().count()])})
        df.write.insertInto(self.name)
        if load_id is not None:
            self._set(
                {_LOADED_PROPERTY_PREFIX + load_id: "true", _LOADING_PROPERTY: ""}
            )

    def has_load(self, load_id: str) -> bool:
        if not self.exists():
            return False
        self._settle()
        return _LOADED_PROPERTY_PREFIX + load_id in self._properties()

    def replace(self, df: DataFrame) -> None:
        with storage.staging(self.spark):
            storage.stage(df).write.mode("overwrite").saveAsTable(self.name)

    def _settle(self) -> None:
        """Resolve an interrupted load, marking it complete if the row count grew since it began."""
        if pending_load := self._properties().get(_LOADING_PROPERTY):
            load_id, count_before = json.loads(pending_load)
            self.spark.catalog.refreshTable(self.name)
            loaded_property = (
                {_LOADED_PROPERTY_PREFIX + load_id: "true"}
                if self.read().count() > count_before
                else {}
            )
            self._set({**loaded_property, _LOADING_PROPERTY: ""})

    def _properties(self) -> dict[str, str]:
        return dict(
            self.spark.sql(
                f"SHOW TBLPROPERTIES IDENTIFIER({to_sql_literal(self.name)})"
            ).collect()
        )

    def _set(self, properties: dict[str, str]) -> None:
        assignments = ", ".join(
            f"{to_sql_literal(key)} = {to_sql_literal(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER({to_sql_literal(self.name)}) SET TBLPROPERTIES ({assignments})"
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns)


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _with_load_partition(df: DataFrame, load_id: str | None) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.lit(load_id or uuid.uuid4().hex))


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    if mismatched_columns := set(df.columns) ^ set(schema.names):
        raise ValueError(
            f"Rows and table differ in these columns: {sorted(mismatched_columns)}"
        )
    return df.to(schema)
