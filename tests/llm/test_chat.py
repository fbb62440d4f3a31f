"""Tests for chat formatting. All conversations here are synthetic."""

from hashlib import sha256
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import chat, queries
from skyledger.llm.chat_template import CONTROL_STRINGS
from skyledger.llm.texts import get_tokenizer_path
from skyledger.storage import stage
from tests.building import from_arrow
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS

TOKENIZER_PATH = get_tokenizer_path(queries.CHAT_TOKENIZER)
TOKENIZER, TEMPLATE = chat.load_chat_tokenizer(Path(TOKENIZER_PATH).read_bytes())
SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "turn"], pa.int64())
    | dict.fromkeys(["role", "text", "section"], pa.string())
)
FRAGMENTS = [*CONTROL_STRINGS, "<|endoftext|>", *"\\<[/s> \né🌧"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def table(spark, turns):
    rows = [dict(zip(SCHEMA.names, (*turn, "extra"))) for turn in turns]
    return from_arrow(spark, pa.Table.from_pylist(rows, SCHEMA))


def reference_audit(turns) -> list[tuple]:
    """Compute every audit column except ``formatted_chars`` directly from the input rows."""
    rows = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
    ]
    audits = []
    for conv_id, messages in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1:])), lambda r: r[0]
    ):
        messages = [row[-2:] for row in messages]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(content.encode()).hexdigest() for content in (transcript, loss_text)
        ]
        audits.append((conv_id, len(messages), digests[0], len(loss_text), digests[1]))
    return audits


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(turns):
    text, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(text) == turns
    encoding = TOKENIZER.encode(text)
    mask = chat.span_mask(encoding.offsets, spans[::2])
    loss_ids = [token_id for token_id, in_loss in zip(encoding.ids, mask) if in_loss]
    assert not set(loss_ids) & set(TOKENIZER.get_added_tokens_decoder())
    assert TEMPLATE.unescape(TOKENIZER.decode(loss_ids)) == "".join(
        content for _, content in turns[::2]
    )


def test_formats_text_input_ids_and_loss_mask(spark):
    turns = table(spark, [(1, 1, "assistant", " No </s>"), (1, 0, "user", "Rain?")])
    example = chat.format_conversations(turns, TOKENIZER_PATH).first()
    assert example.whole and example.text == r"<s>[INST]Rain?[/INST][ANS] No <\/s></s>"
    assert example.input_ids == TOKENIZER.encode(example.text).ids
    assert example.loss_mask == [False] * 6 + [True] * (len(example.input_ids) - 7) + [
        False
    ]


def test_edge_case_rows_round_trip(spark):
    roles = ["user", "assistant", None, "tool[TEXT]", "assistant"]
    turns = [(1, i // 2, roles[i % 5], text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    turns += [(None, None, "assistant", "last"), (None, 2**63 - 1, "assistant", "b")]
    turns += [(None, -(2**63), "user", "a"), *[(3, 0, "assistant", "again")] * 2]
    turns += [(4, 0, "assistant", "very long " * 60_000), (5, 0, None, None)]
    audit = queries.chat_audit(table(spark, turns))
    assert_same_rows(audit.drop("formatted_chars"), reference_audit(turns))
    assert queries.chat_audit(table(spark, [])).isEmpty()


def test_oversized_conversation_is_split_losslessly(spark):
    turns = [
        (1, 7 * n, ["user", "assistant"][n % 2], f"turn {n} </s>\\") for n in range(300)
    ]
    turns += [(1, 70, "assistant", "echo")] * 100 + [(1, None, "user", "bye")]
    unsplit = chat.format_conversations(table(spark, turns), TOKENIZER_PATH).first()
    split_df = stage(
        chat.format_conversations(table(spark, turns), TOKENIZER_PATH, max_chars=1000)
    )
    parts = split_df.orderBy("part").collect()
    assert len({part.part >> 32 for part in parts}) > 10
    assert all(len(part.text) < 1000 and not part.whole for part in parts)
    for name in ("text", "input_ids", "loss_mask"):
        assert [item for part in parts for item in part[name]] == list(unsplit[name])
    assert_same_rows(
        chat.audit_examples(split_df, TOKENIZER_PATH),
        [(*reference_audit(turns)[0], len(unsplit.text))],
    )
