"""Table-backed running sums over a stream, with an update cost that scales with batch size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import FolderTable


class LeveledSumStore:
    """Running sums by key, stored in LSM-style levels where level k holds 2**k batches.

    Each batch is compacted into the lowest free level together with all levels below it, so both
    the rewrites per row and the tables opened per read are logarithmic in the number of batches.
    A batch never modifies the levels it merges from, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)

    def add(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Add a batch and return partial sums that together cover all batches so far.

        Files are sorted by the keys, so a filter on them skips most of the stored data.
        """
        num_batches = batch_id + 1
        active_levels = [
            level
            for level in range(num_batches.bit_length())
            if num_batches >> level & 1
        ]
        combined = reduce(
            DataFrame.unionByName, map(self._read, range(active_levels[0])), batch_df
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in batch_df.columns
            if name not in self.keys
        ]
        compacted = (
            combined.groupBy(self.keys).agg(*sum_exprs).sortWithinPartitions(self.keys)
        )
        self._level(active_levels[0]).replace(compacted)
        return reduce(DataFrame.unionByName, map(self._read, active_levels))

    def _level(self, level: int) -> FolderTable:
        return FolderTable(self.spark, f"{self.folder}/level-{level}")

    def _read(self, level: int) -> DataFrame:
        return self._level(level).read()
