"""Finding documents that hold a benchmark item, even with its passages in another order.

A seed is the hash of ``min_match`` consecutive tokens. Documents and items are joined on their
seeds. Since every tile consists of shared seeds, a pair whose seeds cover too little of the item
is ruled out exactly; the other pairs are tiled (see ``tiling``).

A Bloom filter of bounded size keeps nearly all seeds of the corpus out of the join. A larger
benchmark makes it let more through, but it never holds back a true seed.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import (
    DOCUMENT_KEY,
    beside_documents,
    document_key,
    in_portions,
    keep_batches_small,
    utf8_text,
)
from skyledger.llm.tiling import Tile, Tokens, greedy_tiles
from skyledger.operators.lookup import lookup_join
from skyledger.storage import stage

# None of these changes the result. The filter has one 64-bit word for each seed, up to a limit.
MAX_FILTER_WORDS = 1 << 22
# A seed that so many items share is boilerplate, and is not joined where that is safe.
BOILERPLATE_ITEMS = 16
# A document meets its candidate items in bundles of about this size at most.
BUNDLE_BYTES = 8 * 1024 * 1024

_FILTER_SHIFTS = (46, 52, 58)
_TILE = pa.struct([(name, pa.int32()) for name in Tile._fields])
_TILES = "array<struct<item_start: int, doc_start: int, length: int>>"


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``tiles`` wherever a document holds an item.

    ``benchmark`` has ``item_id`` and ``text``. Tokens are case-folded runs of letters and digits.
    ``coverage`` is the share of the item's tokens in tiles of at least ``min_match`` tokens, and
    must reach ``threshold``. Null texts and those shorter than ``min_match`` match nothing.
    Items with equal texts appear once, under their smallest id, and so do repeated documents.
    """
    return _matches(docs, benchmark, min_match, threshold).drop("text_hash")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Add what ``benchmark_matches`` finds to every row of the corpus.

    ``contaminated`` tells whether it holds any item and ``n_items`` how many. ``item_id`` and
    ``coverage`` describe the best covered one, the lowest id in a tie, and are null without one.
    """
    best = F.struct(-F.col("coverage"), "item_id")
    findings = (
        _matches(docs, benchmark, min_match, threshold)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", best).alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    added = {
        "contaminated": F.col("n_items").isNotNull(),
        "n_items": F.coalesce("n_items", F.lit(0)),
        "item_id": F.col("item_id"),
        "coverage": F.col("coverage"),
    }
    # Field by field, so that a text which nobody reads later is pruned before the join.
    own = {
        name: F.col("doc")[name] for name in docs.columns if name.lower() not in added
    }
    columns = [column.alias(name) for name, column in (own | added).items()]
    return beside_documents(docs, findings).select(columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """The rows in which ``benchmark_matches`` finds nothing, unchanged."""
    found = (
        _matches(docs, benchmark, min_match, threshold).groupBy(*DOCUMENT_KEY).count()
    )
    return beside_documents(docs, found).filter(F.col("count").isNull()).select("doc.*")


def _matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and threshold above 0 and at most 1"
        )
    keep_batches_small(docs.sparkSession)
    corpus = docs.select("doc_id", "text")
    items = stage(_items(benchmark, min_match))
    seeds, size = items.agg(
        F.sum(F.size("seeds")), F.sum(F.length("item_text"))
    ).first()
    index = stage(_seed_index(items, min_match, threshold))
    pairs = _candidates(
        corpus, index, _bloom_filter(index, seeds or 1), min_match, threshold
    )

    bundle = F.pmod(F.xxhash64("item"), F.lit(math.ceil((size or 1) / BUNDLE_BYTES)))
    bundles = (
        lookup_join(
            pairs, items.drop("seeds"), ["item"], spread_by="text_hash", how="inner"
        )
        .groupBy(*DOCUMENT_KEY, bundle.alias("bundle"))
        .agg(
            F.collect_list(F.struct("item", "item_id", "tokens", "item_text")).alias(
                "items"
            )
        )
    )
    texts = F.struct(
        F.col("doc.text").cast("binary").alias("doc"),
        F.col("items.item_text").alias("items"),
    )
    tiles = in_portions(texts, f"array<{_TILES}>", lambda: partial(_tile, min_match))
    tiled = beside_documents(corpus, bundles, "inner").withColumn("tiles", tiles)
    covered = F.aggregate(
        "tiles.length", F.lit(0), lambda total, length: total + length
    )
    return (
        tiled.select(*DOCUMENT_KEY, F.inline(F.arrays_zip("items", "tiles")))
        .select(*DOCUMENT_KEY, "items.*", "tiles")
        .withColumn("coverage", covered / F.col("tokens"))
        .filter(F.col("coverage") >= threshold)
        .dropDuplicates([*DOCUMENT_KEY, "item"])
        .select(*DOCUMENT_KEY, "item_id", "coverage", "tiles")
    )


def _items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """The distinct items, numbered, with their seeds in order and the number of their tokens."""

    def all_seeds(texts: pa.Array) -> pa.Array:
        seeds = [
            Tokens(text).window_hashes(min_match).view(np.int64)
            for text in texts.to_pylist()
        ]
        return pa.array(seeds, pa.list_(pa.int64()))

    texts = benchmark.groupBy(utf8_text().alias("item_text")).agg(
        F.min("item_id").alias("item_id")
    )
    seeds = in_portions(F.col("item_text"), "array<bigint>", lambda: all_seeds)
    return texts.withColumn("seeds", seeds).withColumns(
        {
            "item": F.monotonically_increasing_id(),
            "tokens": F.size("seeds") + min_match - 1,
        }
    )


def _union(places: Column) -> Column:
    """Aggregate lists of an item's token places into their set."""
    return F.array_distinct(F.flatten(F.collect_set(places)))


def _seed_index(items: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """Each item's seeds with the token ``places`` that they cover.

    Boilerplate would pair every document that has it with every item that has it. Where it is
    too short to reach the threshold alone, it is left out and its tokens are ``granted``.
    """
    start = F.col("start")
    seeds = items.select("item", "tokens", F.posexplode("seeds").alias("start", "seed"))
    sharing = seeds.groupBy("seed").agg(F.count_distinct("item").alias("sharing"))
    common = sharing.filter(F.col("sharing") >= BOILERPLATE_ITEMS)
    seeds = lookup_join(seeds, common, ["seed"], spread_by="item").withColumns(
        {
            "places": F.sequence(start, start + min_match - 1),
            "common": F.isnotnull("sharing"),
        }
    )
    per_item = seeds.groupBy("item", "tokens").agg(
        F.size(_union(F.when(F.col("common"), F.col("places")))).alias("boilerplate"),
        F.collect_list(F.struct("seed", "places", "common")).alias("seeds"),
    )
    harmless = F.col("boilerplate") / F.col("tokens") < threshold
    granted = F.when(harmless, F.col("boilerplate")).otherwise(0).alias("granted")
    return (
        per_item.select("item", "tokens", "boilerplate", F.inline("seeds"))
        .filter(~(harmless & F.col("common")))
        .groupBy("seed", "item", "tokens", granted)
        .agg(_union(F.col("places")).alias("places"))
    )


def _bloom_filter(index: DataFrame, seeds: int) -> Broadcast:
    """A blocked Bloom filter: a seed's low bits choose a word, its high bits three bits in it."""
    size = min(1 << seeds.bit_length(), MAX_FILTER_WORDS)
    shifts = F.array(
        *(F.shiftright("seed", by).bitwiseAND(63) for by in _FILTER_SHIFTS)
    )
    bits = index.select(
        F.col("seed").bitwiseAND(size - 1).alias("word"), F.explode(shifts)
    )
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("col").cast("int")
    )
    filled, masks = bits.groupBy("word").agg(F.bit_or(mask)).toArrow().columns
    words = np.zeros(size, np.int64)
    words[filled.to_numpy()] = masks.to_numpy()
    return index.sparkSession.sparkContext.broadcast(words)


def _likely_seeds(words: np.ndarray, min_match: int, texts: pa.Array) -> pa.Array:
    """The distinct seeds of each text that pass the filter."""
    passing = []
    for text in texts.to_pylist():
        seeds = Tokens(text).window_hashes(min_match).view(np.int64)
        for by in _FILTER_SHIFTS:
            seeds = seeds[
                words[seeds & (len(words) - 1)] >> (seeds >> by & 63) & 1 == 1
            ]
        passing.append(list(set(seeds.tolist())))
    return pa.array(passing, pa.list_(pa.int64()))


def _candidates(
    corpus: DataFrame,
    index: DataFrame,
    bloom: Broadcast,
    min_match: int,
    threshold: float,
) -> DataFrame:
    """The pairs of document and ``item`` whose shared seeds cover enough of the item."""
    seeds = in_portions(
        utf8_text(),
        "array<bigint>",
        lambda: partial(_likely_seeds, bloom.value, min_match),
    )
    found = stage(corpus.select(*document_key(), seeds.alias("seeds")))
    hits = found.select(*DOCUMENT_KEY, F.explode("seeds").alias("seed"))
    return (
        lookup_join(hits, index, ["seed"], spread_by="text_hash", how="inner")
        .groupBy(*DOCUMENT_KEY, "item", "tokens", "granted")
        .agg(F.size(_union(F.col("places"))).alias("seeded"))
        .filter((F.col("seeded") + F.col("granted")) / F.col("tokens") >= threshold)
        .select(*DOCUMENT_KEY, "item")
    )


def _tile(min_match: int, bundles: pa.StructArray) -> pa.Array:
    tiles = []
    for bundle in bundles.to_pylist():
        doc = Tokens(bundle["doc"])
        tiles.append(
            [greedy_tiles(Tokens(item), doc, min_match) for item in bundle["items"]]
        )
    return pa.array(tiles, pa.list_(pa.list_(_TILE)))
