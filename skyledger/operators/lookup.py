"""Joins between a large table with potentially skewed keys and a smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.storage import checkpoint

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 1_000_000
# Keys outside the top N by row count hold too small a share of the rows to need salting.
MAX_HOT_KEYS = 10_000
# A stream's keys cannot be counted in advance, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 16
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**19

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    ``lookup_df`` is checkpointed and its size estimated. If it is small, it is broadcast and
    ``df`` is not shuffled. Otherwise hot keys are salted in proportion to their row counts.
    Both sides then enter the join as plain shuffles, so adaptive query execution can still
    split a salt bucket that is skewed by many identical rows.

    Args:
        spread_by: A column of ``df`` that varies within a key, hashed to derive the salt.
        count_in: Find the hot keys in this table, if it is cheaper to scan than ``df``.
    """
    lookup_df = checkpoint(lookup_df)
    if _estimate_size_bytes(lookup_df) <= BROADCAST_BYTES:
        return _null_safe_join(df, F.broadcast(lookup_df), keys, how)

    if df.isStreaming:
        num_salts = F.lit(STREAM_SALT_BUCKETS)
    else:
        hot_keys_df = F.broadcast(
            checkpoint(_find_hot_keys(df if count_in is None else count_in, keys))
        )
        df = _null_safe_join(df, hot_keys_df, keys, "left")
        lookup_df = _null_safe_join(lookup_df, hot_keys_df, keys, "left")
        num_salts = F.coalesce("_salts", F.lit(1))
    df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts)).drop("_salts")
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return _null_safe_join(df, lookup_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in ``keys_df`` and definite non-matches.

    ``df`` is not shuffled: each key in ``keys_df`` sets two bits in a broadcast Bloom filter of
    bounded size. The false positive rate grows with the number of keys.
    """
    # Align the key types, since equal numbers of different types hash differently.
    keys_df = keys_df.select(
        [F.col(k).try_cast(df.schema[k].dataType).alias(k) for k in keys]
    )
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(SIEVE_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), hash_bits.bitwiseAND(63).cast("int")
        )
        for hash_bits in (key_hash, F.shiftright(key_hash, 6))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_marks")
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_contain = F.col("_marks").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(might_contain).drop(*bloom_df.columns), joined_df.filter(
        ~might_contain
    ).drop(*bloom_df.columns)


def with_area(df: DataFrame, stations: DataFrame, spread_by: str) -> DataFrame:
    """Add each station's ``area`` from ``stations``, defaulting to ``unknown``."""
    joined_df = lookup_join(
        df, stations.select("station_id", "area"), ["station_id"], spread_by
    )
    return joined_df.fillna({"area": "unknown"})


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    salt_counts_df = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    return (
        salt_counts_df.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast(
        "bigint"
    )
    variable_length_cols = [
        field.name
        for field in df.schema
        if field.dataType.typeName() in ("string", "binary", "array", "map", "struct")
    ]
    if variable_length_cols:
        row_bytes += F.octet_length(F.to_json(F.struct(*variable_length_cols)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
