"""Convert conversations to training examples, with loss masks aligned by character offsets.

Each conversation is rendered in full and tokenized once. The spans of the turns to train on are
then located in the token offsets by binary search.

The template's markers are special tokens, so no token crosses a turn boundary. An oversized
conversation can therefore be split between turns and distributed across tasks without changing
its tokens or its mask.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator, Sized
from functools import partial
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from skyledger.llm.chat_template import CONTROL_STRINGS, ChatTemplate, Turn
from skyledger.llm.texts import (
    CHUNK_BYTES,
    built_once,
    split_batches,
    broadcast_tokenizer,
)
from skyledger.operators.lookup import lookup_join

_TURN_OVERHEAD = 16
_EXAMPLE_SCHEMA = "part bigint, whole boolean, text string, input_ids array<int>, loss_mask array<boolean>"
_SIZES_SCHEMA = "n_turns bigint, loss_chars bigint, formatted_chars bigint"


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    learn_from: Collection[str] = ("assistant",),
    max_chars: int = 500_000,
) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` to tokenized training examples.

    Rows are ordered by ``turn`` (nulls last), then by role and text; duplicates are kept as
    separate turns. A null role or text is treated as empty, and rows with a null id form one
    conversation. Other columns are ignored. The tokenizer is a ``tokenizers`` JSON file; the
    template's markers are appended to its vocabulary.

    Returns:
        ``conv_id``, ``part``, ``whole``, ``text``, ``input_ids`` and ``loss_mask``, which is true
        for the text of the roles in ``learn_from``. A conversation is one ``whole`` row unless it
        exceeds ``max_chars`` characters, in which case it is split at turn boundaries.
        Concatenating the parts in ``part`` order reproduces the unsplit example.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    text_cols = (
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    sorted_turns = (
        _with_sections(turns.select("conv_id", "turn", *text_cols), max_chars)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
    )
    build_examples = partial(
        _generate_examples, tokenizer_broadcast, frozenset(learn_from), max_chars
    )
    return _map_rows(sorted_turns.drop("turn"), build_examples, _EXAMPLE_SCHEMA)


def audit_examples(examples: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each conversation from its token ids and mask alone, for comparison with its source.

    Returns:
        ``conv_id``, ``n_turns``, ``turns_sha256`` (of each turn's role and text, each followed
        by a newline), ``loss_chars`` and ``loss_sha256`` (of the unescaped text selected by the
        loss mask) and ``formatted_chars``. Requires a tokenizer that decodes losslessly.
    """
    tokenizer_broadcast = broadcast_tokenizer(examples.sparkSession, tokenizer_path)
    parts = _map_rows(
        examples.select("conv_id", "part", "whole", "input_ids", "loss_mask"),
        partial(_decode_examples, tokenizer_broadcast),
        f"part bigint, whole boolean, turns binary, loss binary, {_SIZES_SCHEMA}",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    audits = _map_rows(
        sorted_parts,
        _merge_audit_parts,
        f"turns_sha256 string, loss_sha256 string, {_SIZES_SCHEMA}",
    )
    return audits.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def span_mask(token_spans: list[tuple], spans: list[tuple]) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Inputs are sorted (start, end) pairs."""
    mask = np.zeros(len(token_spans), bool)
    for start, end in spans:
        if start < end:
            first_token = bisect_right(token_spans, start, key=itemgetter(1))
            mask[
                first_token : bisect_left(
                    token_spans, end, first_token, key=itemgetter(0)
                )
            ] = True
    return mask


def load_chat_tokenizer(tokenizer_file: bytes) -> tuple[Tokenizer, ChatTemplate]:
    """Return the tokenizer with chat markers added, and a template escaping its special tokens."""
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    # A post-processor may trim whitespace from offsets, shifting tokens outside their turn's span.
    tokenizer.post_processor = None
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(CONTROL_STRINGS))
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return tokenizer, ChatTemplate(
        token.content for token in added_tokens if token.special
    )


def _with_sections(turns: DataFrame, max_chars: int) -> DataFrame:
    """Add a ``section`` column bucketing oversized conversations by turn range; null for others."""
    turn = F.col("turn").cast("double")
    sizes = turns.groupBy("conv_id").agg(
        (F.sum(F.length("role") + F.length("text") + _TURN_OVERHEAD) / max_chars).alias(
            "loads"
        ),
        F.min(turn).alias("first"),
        F.max(turn).alias("last"),
    )
    joined = lookup_join(
        turns, sizes.filter(F.col("loads") > 1), ["conv_id"], spread_by="turn"
    )
    fraction = (turn - F.col("first")) / (F.col("last") - F.col("first") + 1)
    fraction = F.coalesce(fraction, F.col("first").isNotNull().cast("double"))
    return joined.select(
        *turns.columns, F.floor(fraction * F.col("loads")).alias("section")
    )


def _generate_examples(
    shipped: Broadcast, learn_from: frozenset, max_chars: int, rows: Iterable[dict]
) -> Iterator[dict]:
    tokenizer, template = built_once(shipped, load_chat_tokenizer)
    for (conv_id, section), section_rows in groupby(
        rows, itemgetter("conv_id", "section")
    ):
        parts = _chunk_turns(map(itemgetter("role", "text"), section_rows), max_chars)
        for part, turns in enumerate(parts, (section or 0) << 32):
            text, spans = template.render(turns, begins=part == 0)
            encoding = tokenizer.encode(text, add_special_tokens=False)
            loss_spans = [
                span for (role, _), span in zip(turns, spans) if role in learn_from
            ]
            yield {
                "conv_id": conv_id,
                "part": part,
                "whole": section is None,
                "text": text,
                "input_ids": np.array(encoding.ids, np.int32),
                "loss_mask": span_mask(encoding.offsets, loss_spans),
            }


def _chunk_turns(turns: Iterable[Turn], max_chars: int) -> Iterator[list[Turn]]:
    chunk, chunk_size = [], 0
    for role, text in turns:
        turn_size = len(role) + len(text) + _TURN_OVERHEAD
        if chunk and chunk_size + turn_size > max_chars:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append((role, text))
        chunk_size += turn_size
    yield chunk


def _decode_examples(shipped: Broadcast, examples: Iterable[dict]) -> Iterator[dict]:
    """Decode examples, hashing whole conversations here so only split ones shuffle raw bytes."""
    tokenizer, template = built_once(shipped, load_chat_tokenizer)
    decode = partial(tokenizer.decode, skip_special_tokens=False)
    for example in examples:
        ids = example.pop("input_ids")
        mask = example.pop("loss_mask")
        formatted = decode(ids)
        loss_text = template.unescape(decode(list(compress(ids, mask))))
        turns = template.parse(formatted)
        contents = {
            "turns": "".join(f"{role}\n{text}\n" for role, text in turns),
            "loss": loss_text,
        }
        for name, content in contents.items():
            utf8 = content.encode()
            example[name] = hashlib.sha256(utf8).digest() if example["whole"] else utf8
        sizes = {
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
            "formatted_chars": len(formatted),
        }
        yield example | sizes


def _merge_audit_parts(parts: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        audit = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in conv_parts:
            audit = {name: total + part[name] for name, total in audit.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name])
        for name, hasher in hashers.items():
            audit[f"{name}_sha256"] = (
                part[name].hex() if part["whole"] else hasher.hexdigest()
            )
        yield {"conv_id": conv_id, **audit}


def _map_rows(rows: DataFrame, func: Callable, output_ddl: str) -> DataFrame:
    """Stream each partition through ``func``, which yields ``conv_id`` and ``output_ddl`` fields."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(
            row for batch in split_batches(batches) for row in batch.to_pylist()
        ):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row.values() if isinstance(value, Sized)
            )
            if buffer_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_batches, schema)
