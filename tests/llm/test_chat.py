from dataclasses import replace
from functools import cache
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import chat, queries
from farelake.sources.tables import literal_table
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import prose, with_extra_columns

# All turns are synthetic; these fragments imitate the template's control tokens.
FRAGMENTS = [
    *chat.ChatTemplate().controls,
    "<|endoftext|>",
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    " ",
    "\n",
    "😀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=6).map(
    "".join
)
TURNS = st.lists(
    st.tuples(st.sampled_from(["system", "user", "assistant"]) | TEXTS, TEXTS),
    min_size=1,
    max_size=5,
)
# The same vocabulary in both file formats; ids >= ORDINARY_IDS are special tokens.
FILES = (queries.CHAT_TOKENIZER, "byte_bpe_50k.json")
ORDINARY_IDS = 50_256
parametrize_formats = pytest.mark.parametrize("file", FILES)


@cache
def chat_format(file=queries.CHAT_TOKENIZER):
    return chat.ChatFormat.from_file(queries.resolve_tokenizer_path(file))


def compute_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@parametrize_formats
@settings(max_examples=300, deadline=None)
@given(TURNS)
def test_turns_round_trip_and_loss_mask_covers_exactly_assistant_text(file, turns):
    formatted, ids, mask = chat_format(file).encode(turns)
    assert chat_format(file).template.parse(formatted) == turns
    assert (
        chat_format(file).tokenizer.decode(ids, skip_special_tokens=False) == formatted
    )
    assert chat_format(file).loss_text(ids, mask) == "".join(
        text for role, text in turns if role == "assistant"
    )


@settings(max_examples=300, deadline=None)
@given(TURNS)
def test_offsets_from_ranks_match_tokenizers_library(turns):
    formatted, _ = chat_format(FILES[1]).template.render(turns)
    actual, expected = (chat_format(file).tokenizer.encode(formatted) for file in FILES)
    assert np.array_equal(
        actual.ids.clip(max=ORDINARY_IDS), expected.ids.clip(max=ORDINARY_IDS)
    )
    assert np.array_equal(actual[1:], expected[1:])


@pytest.mark.parametrize("character", " \na")
def test_encodes_over_a_million_repeated_characters_without_truncation(character):
    text = character * 1_100_000 + "end"
    _, ids, mask = chat_format().encode([("assistant", text)])
    assert chat_format().loss_text(ids, mask) == text


@parametrize_formats
def test_loss_mask_includes_stop_token_only_when_enabled(file):
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye")]
    tokenizer = chat_format(file).tokenizer
    for learn_to_stop, expected in ((False, ["Hello"]), (True, ["Hello", "</s>"])):
        _, ids, mask = replace(chat_format(file), learn_to_stop=learn_to_stop).encode(
            turns
        )
        assert [
            tokenizer.decode(token, skip_special_tokens=False)
            for token in ids[mask, None]
        ] == expected
        assert chat_format(file).loss_text(ids, mask) == "Hello"


@parametrize_formats
def test_executors_match_driver_tokens_and_masks_with_reused_format(spark, file):
    turns = [("user", "Hi"), ("assistant", "Hello 😀")]
    formatted, ids, mask = chat_format(file).encode(turns)
    df = literal_table(
        spark,
        [(1, index, *turn) for index, turn in enumerate(turns)],
        queries.TABLES["conversations"],
    )
    assert rows(chat.format_conversations(df, chat_format(file))) == [
        (1, formatted, ids.tolist(), mask.tolist())
    ]


def test_handles_edge_cases_and_very_long_conversations(spark):
    edge_cases = [
        (1, None, "assistant", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 1, None, None),
    ]
    edge_cases += [
        (None, 0, "assistant", "twice"),
        (None, 0, "assistant", "twice"),
        (2, 0, "assistant", ""),
    ]
    long_conversation = [
        (("user", "assistant")[index % 2], prose(index, 30_000 if index == 1 else 3))
        for index in range(3000)
    ]
    records = edge_cases + [
        (3, index, *turn) for index, turn in enumerate(long_conversation)
    ]
    df = with_extra_columns(
        literal_table(spark, records, queries.TABLES["conversations"]),
        "turns",
        "formatted",
    )
    expected = [
        compute_digests(
            1, [("", ""), ("user", "a"), ("user", "b"), ("assistant", "last")]
        ),
        compute_digests(None, [("assistant", "twice")] * 2),
        compute_digests(2, [("assistant", "")]),
        compute_digests(3, long_conversation),
    ]
    assert_same_rows(
        queries.chat_digests(df.repartition(3)).drop("formatted_chars"), expected
    )
    assert rows(chat.format_conversations(df.limit(0), chat_format())) == []
