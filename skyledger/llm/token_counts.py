"""Exact BPE token counts using vectorized merges over batches of pre-tokens.

A batch's pre-tokens are concatenated into one symbol array. In each iteration, every sequence
merges all occurrences of its lowest-ranked pair, using a few array operations for the whole
batch. A sequence with no mergeable pairs is finished, and its final length is its token count.

Only the normalizer and pre-tokenizer come from the ``tokenizers`` library, so that its Unicode
tables apply. Per-word token counts are kept in a bounded cache. No shuffle is required.
"""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.texts import (
    built_once,
    map_in_chunks,
    limit_arrow_batch_size,
    broadcast_tokenizer,
    utf8_text,
)

MEMO_CHARACTERS = 12_000_000

_NO_RANK = np.iinfo(np.int32).max
# Matches a word with its leading whitespace. Only a space or line feed acts as a word delimiter.
_WORD_PATTERN = re.compile(r"\s*+\S++(?:[^\S \n]\s*+\S*+)*+|\s+")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``: the token count of the full ``text``, excluding BOS and EOS tokens.

    The tokenizer must be a ``tokenizers`` JSON file for a byte-level BPE whose pre-tokens do not
    span a word and its trailing whitespace. A special token in the text counts as one token.
    Null and empty texts have zero tokens.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _validate_tokenizer_spec(json.loads(tokenizer_broadcast.value))
    counts = map_in_chunks(
        utf8_text(),
        "bigint",
        lambda: built_once(tokenizer_broadcast, TokenCounter).count,
    )
    return docs.withColumn("n_tokens", counts)


class MergeTable:
    """BPE merge rules, given in rank order as rows of (left, right, merged) symbols."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.reshape(-1, 3).astype(np.int64).T
        pairs = left << 32 | right
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_RANK).astype(np.int32)

        # Merging all occurrences at once is only correct if no merge enables an earlier one.
        producer_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(producer_ranks, self._merged, np.arange(len(pairs)))
        if np.any(
            np.maximum(producer_ranks[left], producer_ranks[right])
            >= np.arange(len(pairs))
        ):
            raise ValueError(
                "Unsupported tokenizer: a merge uses a symbol that a later one makes"
            )

    def survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's length after merging. ``symbols`` concatenates non-empty sequences."""
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        symbols = symbols.astype(np.int64)
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = self._rank_at(np.arange(len(symbols)), symbols, is_last)
        while len(active):
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_RANK
            counts[active[~can_merge]] = lengths[~can_merge]

            keep_mask = np.repeat(can_merge, lengths)
            pair_starts = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[pair_starts + 1], keep_mask[pair_starts] = (
                self._merged[ranks[pair_starts]],
                False,
            )
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            is_last = is_last[keep_indices]
            merged_positions = np.searchsorted(keep_indices, pair_starts + 1)
            for changed_positions in (merged_positions - 1, merged_positions):
                ranks[changed_positions] = self._rank_at(
                    changed_positions, symbols, is_last
                )
            active = active[can_merge]
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
        return counts

    def _rank_at(
        self, positions: np.ndarray, symbols: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            (self._pairs[indices] == pairs) & ~is_last[positions],
            self._ranks[indices],
            _NO_RANK,
        )


def _drop_overlapping_positions(places: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run: in ``aaa`` only the first pair can merge."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) > 1, places, 0)
    )
    return places[(places - run_start) % 2 == 0]


class TokenCounter:
    """Counts tokens in Arrow arrays of UTF-8 text, caching the count for each word."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._table = MergeTable(np.array(merges, np.int64))

        # Map each byte-level character to its symbol inside a pre-token (row 0) and at its end (row 1).
        alphabet = ByteLevel.alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._symbols = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            self._symbols[:, ord(char)] = vocabulary[char], vocabulary[char + suffix]

        preprocessing_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(preprocessing_spec))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._known: dict[str, int] = {}
        self._known_characters = 0

    def count(self, texts: pa.Array) -> pa.Array:
        if self._known_characters > MEMO_CHARACTERS:
            self._known, self._known_characters = {}, 0
        doc_segments = [
            self._special.split(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        doc_words = [
            list(chain.from_iterable(map(_WORD_PATTERN.findall, segments)))
            for segments in doc_segments
        ]
        uncached_words = list(
            set(chain.from_iterable(doc_words)).difference(self._known)
        )
        self._known.update(zip(uncached_words, self._count_words(uncached_words)))
        self._known_characters += sum(map(len, uncached_words))
        get_count = self._known.__getitem__
        counts = [
            len(segments) - 1 + sum(map(get_count, words))
            for segments, words in zip(doc_segments, doc_words)
        ]
        return pa.array(counts, pa.int64())

    def _count_words(self, words: list[str]) -> list[int]:
        pre_tokens, word_indices = [], []
        for word_index, splits in enumerate(
            map(self._split, map(self._normalize, words))
        ):
            for pre_token, _ in splits:
                pre_tokens.append(pre_token)
                word_indices.append(word_index)
        if not pre_tokens:
            return [0] * len(words)
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        is_last = np.zeros(len(code_points), np.uint8)
        is_last[np.cumsum(lengths) - 1] = 1
        token_counts = self._table.survivors(
            self._symbols[is_last, code_points], lengths
        )
        return (
            np.bincount(word_indices, token_counts, len(words))
            .astype(np.int64)
            .tolist()
        )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    match_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    unsupported = {
        "no merges": "merges" not in model,
        "no byte-level alphabet": last_step.get("type") != "ByteLevel",
        "a prefix space": last_step.get("add_prefix_space"),
        **{option: model.get(option) for option in options},
        "special strings that are not matched literally": any(
            token[flag] for token in spec["added_tokens"] for flag in match_flags
        ),
    }
    if violations := [name for name, present in unsupported.items() if present]:
        raise ValueError(f"Unsupported tokenizer: it has {', '.join(violations)}")
