"""Score texts with a hidden Markov (HMM) language model, trained by distributed Baum-Welch.

The states emit symbols. Each of the most frequent words has a dedicated symbol. Other words are
hashed by suffix to a shared symbol, and their probability within it comes from their exact,
smoothed count. The model therefore covers the whole vocabulary while the HMM has a fixed size.

The vocabulary grows with the corpus and stays distributed. Only its head, which contains all
high-frequency words, is broadcast; counts for the long tail are looked up with a join.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.markov import Chain, expected_counts, log_likelihoods
from skyledger.llm.texts import split_batches, utf8_text
from skyledger.storage import stage

SMOOTHING = 0.1
WORD_SYMBOLS = 16_384
SUFFIX_SYMBOLS = 4_096
# Number of most frequent short words to broadcast; all other words are looked up with a join.
HEAD_WORDS = 262_144
MAX_HEAD_WORD_BYTES = 64
# Training splits long texts into sequences of this length, keeping every token. Scoring does not.
TRAINING_SEQUENCE_LENGTH = 1_024
WORDS_COUNTED_AT_ONCE = 1_000_000

# Words never contain whitespace, so none can collide with the end token.
_END_TOKEN = b"\n"
_SUFFIX_BYTES = 3
_SYMBOL_DTYPE = np.dtype("<u2")
_CHUNK_BYTES = 8 * 1024 * 1024
_TRAINING_CHUNK_BYTES = 1024 * 1024
# Emission prior: pseudocounts added to each state, following the corpus-wide symbol distribution.
_PRIOR_TOKENS = 2_000
_INITIAL_SELF_TRANSITION_PROB = 0.99

_ENCODED_SCHEMA = pa.schema(
    [
        ("symbols", pa.binary()),
        ("n_known", pa.int64()),
        ("log_counts", pa.float64()),
        ("tail", pa.list_(pa.binary())),
    ]
)


def score_texts(
    docs: DataFrame, held_out: Column, states: int = 8, passes: int = 6, seed: int = 0
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
    A null or empty text has only the end token. Duplicate rows are each counted and scored. Other
    columns are ignored. If there are no training rows, scores are based on smoothing alone.

    Returns:
        ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, ``base_score`` (the log10 probability under a smoothed unigram model)
        and ``score`` (the log10 probability under the HMM).
    """
    if states < 1 or passes < 0:
        raise ValueError("states must be positive and passes must not be negative")
    sc = docs.sparkSession.sparkContext
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select("doc_id", is_held_out, utf8_text().alias("text"))

    vocabulary = stage(_word_counts(texts.filter(~F.col("held_out"))))
    head = _get_top_words(vocabulary, max(HEAD_WORDS, WORD_SYMBOLS))
    token_counts, vocab_sizes = _symbol_totals(vocabulary, head.slice(0, WORD_SYMBOLS))
    # Each suffix symbol reserves one smoothing pseudocount for out-of-vocabulary words.
    masses = token_counts + SMOOTHING * (
        vocab_sizes + (np.arange(len(vocab_sizes)) < SUFFIX_SYMBOLS)
    )

    passthrough_ddl = texts.drop("text").schema.toDDL()
    encoded = texts.mapInArrow(
        partial(_encode, sc.broadcast(head)),
        f"{passthrough_ddl}, {from_arrow_schema(_ENCODED_SCHEMA).toDDL()}",
    )
    encoded = stage(encoded.withColumn("row_id", F.monotonically_increasing_id()))
    chain = _train_hmm(
        encoded.filter(~F.col("held_out")), masses / masses.sum(), states, passes, seed
    )

    scored = encoded.drop("tail").mapInArrow(
        partial(_score_batches, sc.broadcast((chain.as_matrix(), np.log10(masses)))),
        f"{encoded.drop('tail', 'symbols').schema.toDDL()}, n_tokens bigint, log_chain double",
    )
    total_tokens = int(token_counts.sum())
    log_mass = float(np.log10(total_tokens + SMOOTHING * (vocab_sizes.sum() + 1)))
    log_counts = F.col("log_counts") + F.coalesce("tail_log_counts", F.lit(0.0))
    return scored.join(
        _compute_tail_corrections(encoded, vocabulary), "row_id", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_mass).alias("base_score"),
        (log_counts + F.col("log_chain")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, each token's dictionary index, and each text's token offsets."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    parts = split.flatten().view(pa.binary())
    is_word = pc.binary_length(parts).to_numpy() > 0
    words = parts.filter(is_word).dictionary_encode()
    offsets = np.r_[0, is_word.cumsum()]
    offsets = offsets[split.offsets.to_numpy()]
    indices = np.insert(words.indices.to_numpy(), offsets[1:], len(words.dictionary))
    dictionary = pa.concat_arrays([words.dictionary, pa.array([_END_TOKEN])])
    return dictionary, indices, offsets + np.arange(len(offsets))


def _suffix_symbols(words: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(words, -_SUFFIX_BYTES, 1 << 31).dictionary_encode()
    checksums = np.fromiter(map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64)
    return checksums[suffixes.indices.to_numpy()] % SUFFIX_SYMBOLS


def _word_counts(texts: DataFrame) -> DataFrame:
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []

    def aggregate_buffer() -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(buffer).group_by("word", use_threads=False)
        return (
            by_word.aggregate([("count", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    for batch in split_batches(batches, _CHUNK_BYTES):
        dictionary, indices, _ = _tokenize(batch["text"])
        buffer.append(pa.table({"word": dictionary, "count": np.bincount(indices)}))
        if sum(map(len, buffer)) >= WORDS_COUNTED_AT_ONCE:
            yield from aggregate_buffer()
            buffer.clear()
    if buffer:
        yield from aggregate_buffer()


def _get_top_words(vocabulary: DataFrame, top_k: int) -> pa.Table:
    """Return the most frequent short words. A histogram prunes rare words before the sort."""
    words = vocabulary.filter(F.length("word") <= MAX_HEAD_WORD_BYTES)
    bucket = F.floor(F.log2("count"))
    min_bucket = 0
    n_words = 0
    for min_bucket, bucket_size in sorted(
        words.groupBy(bucket).count().collect(), reverse=True
    ):
        if (n_words := n_words + bucket_size) >= top_k:
            break
    return (
        words.filter(bucket >= min_bucket)
        .orderBy(F.desc("count"), "word")
        .limit(top_k)
        .toArrow()
    )


def _symbol_totals(vocabulary: DataFrame, top_words: pa.Table) -> np.ndarray:
    """Return token and distinct word counts per symbol: suffixes first, then ``top_words``."""
    symbol = (
        F.crc32(F.substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES)) % SUFFIX_SYMBOLS
    )
    totals = np.zeros((SUFFIX_SYMBOLS + len(top_words), 2), np.int64)
    for suffix, *sums in (
        vocabulary.groupBy(symbol).agg(F.sum("count"), F.count("*")).collect()
    ):
        totals[suffix] = sums
    totals[SUFFIX_SYMBOLS:, 0], totals[SUFFIX_SYMBOLS:, 1] = (
        top_words["count"].to_numpy(),
        1,
    )
    top_word_totals = totals[SUFFIX_SYMBOLS:].copy()
    np.subtract.at(
        totals, _suffix_symbols(top_words["word"].combine_chunks()), top_word_totals
    )
    return totals.T


def _encode(
    head: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts as symbols. Words outside the head count as unseen and go into ``tail``."""
    log_counts = np.log10(np.append(head.value["count"].to_numpy(), 0) + SMOOTHING)
    for batch in split_batches(batches, _CHUNK_BYTES):
        dictionary, indices, offsets = _tokenize(batch["text"])
        rank = pc.index_in(dictionary, head.value["word"]).fill_null(-1).to_numpy()
        is_top_word = (rank >= 0) & (rank < WORD_SYMBOLS)
        symbol = np.where(
            is_top_word, rank + SUFFIX_SYMBOLS, _suffix_symbols(dictionary)
        ).astype(_SYMBOL_DTYPE)
        tail_positions = np.flatnonzero((rank < 0)[indices])
        tail_offsets = np.searchsorted(tail_positions, offsets).astype(np.int32)
        encoded = [
            pa.array(
                [
                    sequence.tobytes()
                    for sequence in np.split(symbol[indices], offsets[1:-1])
                ]
            ),
            np.diff(offsets) - np.diff(tail_offsets),
            np.add.reduceat(log_counts[rank][indices], offsets[:-1]),
            pa.ListArray.from_arrays(
                tail_offsets, dictionary.take(indices[tail_positions])
            ),
        ]
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *encoded],
            passthrough.column_names + _ENCODED_SCHEMA.names,
        )


def _compute_tail_corrections(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute per-row count and score corrections for tail words that were seen in training."""
    tail = encoded.select("row_id", F.explode("tail").alias("word"))
    correction = F.log10((F.col("count") + SMOOTHING) / SMOOTHING)
    return (
        tail.join(vocabulary, "word")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("tail_known"), F.sum(correction).alias("tail_log_counts")
        )
    )


def _train_hmm(
    encoded: DataFrame, prior: np.ndarray, states: int, passes: int, seed: int
) -> Chain:
    """Run Baum-Welch. Sticky, randomly initialized states soon specialize by language and genre."""
    noise = np.random.default_rng(seed).gamma(1.0, size=(states, len(prior)))
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
    )
    chain = _normalize_counts(Chain(np.ones(states), transitions, prior * noise))
    for _ in range(passes):
        counts = _aggregate_expected_counts(encoded, chain)
        smoothed = Chain(
            counts.first + 1, counts.moves + 1, counts.emits + _PRIOR_TOKENS * prior
        )
        chain = _normalize_counts(smoothed)
    return chain


def _normalize_counts(counts: Chain) -> Chain:
    return Chain(*(part / part.sum(axis=-1, keepdims=True) for part in counts))


def _aggregate_expected_counts(encoded: DataFrame, chain: Chain) -> Chain:
    """Sum expected counts across partitions with a shuffle, collecting only the totals."""
    matrix = chain.as_matrix()
    matrix_bc = encoded.sparkSession.sparkContext.broadcast(matrix)
    state_cols = [f"state_{state}" for state in range(len(matrix))]
    partial_counts = encoded.select("symbols").mapInArrow(
        partial(_compute_partition_counts, matrix_bc, state_cols),
        ", ".join(["cell bigint", *(f"{name} double" for name in state_cols)]),
    )
    col_indices, *sums = (
        partial_counts.groupBy("cell").sum(*state_cols).toArrow().columns
    )
    matrix_bc.destroy()
    counts = np.zeros_like(matrix)
    counts[:, col_indices.to_numpy()] = [column.to_numpy() for column in sums]
    return Chain.from_matrix(counts)


def _compute_partition_counts(
    shipped: Broadcast, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chain = Chain.from_matrix(shipped.value)
    counts = np.zeros_like(shipped.value)
    for batch in split_batches(batches, _TRAINING_CHUNK_BYTES):
        sequences = [
            symbols[start : start + TRAINING_SEQUENCE_LENGTH]
            for symbols in _unpack_sequences(batch)
            for start in range(0, len(symbols), TRAINING_SEQUENCE_LENGTH)
        ]
        counts += expected_counts(chain, sequences).as_matrix()
    col_indices = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([col_indices, *counts[:, col_indices]], ["cell", *names])


def _score_batches(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``n_tokens`` and ``log_chain``, the log probability excluding per-word log counts."""
    matrix, log_masses = model.value
    chain = Chain.from_matrix(matrix)
    for batch in split_batches(batches, _CHUNK_BYTES):
        sequences = _unpack_sequences(batch)
        log_norms = [log_masses[symbols].sum() for symbols in sequences]
        yield (
            batch.drop_columns("symbols")
            .append_column("n_tokens", pa.array(map(len, sequences), pa.int64()))
            .append_column(
                "log_chain", pa.array(log_likelihoods(chain, sequences) - log_norms)
            )
        )


def _unpack_sequences(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.frombuffer(packed, _SYMBOL_DTYPE) for packed in batch["symbols"].to_pylist()
    ]
