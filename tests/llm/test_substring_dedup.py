import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.anchors import Stretches
from farelake.llm.substring_dedup import remove_repeated_passages
from farelake.sources.scratch import stage
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
    split_words,
)


def reference_substring_dedup(texts, window):
    seen = set()
    for doc_id, text in sorted(texts):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_reference(spark, texts, window, **options):
    result = remove_repeated_passages(documents(spark, texts), window, **options)
    actual = [
        (*counts, split_words(text))
        for *counts, text in rows(result, "doc_id", "n_words", "n_removed", "text")
    ]
    assert sorted(actual) == list(reference_substring_dedup(texts, window))


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("abé\xa0\x1f \n\r", max_size=150), min_size=1, max_size=4
    ),
    st.integers(1, 11),
)
def test_each_window_is_covered_once_and_equal_windows_share_an_anchor(texts, window):
    spans = Stretches.of(pa.array(texts, pa.string()), window)
    positions, anchor_by_window = [], {}
    span_texts = spans.texts(spans.rows >= 0).to_pylist()
    for row, anchor, start, periodic, text in zip(
        spans.rows, spans.anchors, spans.starts, spans.periodic, span_texts
    ):
        words = split_words(text)
        assert words == split_words(texts[row])[start : start + len(words)]
        windows = [
            tuple(words[offset : offset + window])
            for offset in range(len(words) - window + 1)
        ]
        assert all(
            anchor_by_window.setdefault(ngram, anchor) == anchor for ngram in windows
        )
        assert periodic or len(set(windows)) == len(windows)
        positions += [(row, start + offset) for offset in range(len(windows))]
    assert positions == [
        (row, i)
        for row, text in enumerate(texts)
        for i in range(len(split_words(text)) - window + 1)
    ]


@pytest.mark.parametrize(
    ("window", "group_rows"), [(1, 1000), (4, 3), (11, 1000), (11, 2)]
)
def test_matches_brute_force_on_small_vocabulary(spark, window, group_rows):
    rng = Random(window)
    texts = [
        "".join(rng.choices(["a ", "A\n", "a\t "], k=rng.randrange(90)))
        for _ in range(50)
    ]
    assert_matches_reference(
        spark,
        list(zip(rng.sample(range(-30, 30), 50), texts)),
        window,
        group_rows=group_rows,
    )


def test_matches_brute_force_on_shared_passages_duplicates_and_long_periodic_text(
    spark,
):
    shared = prose("shared", 55)
    texts = [
        f"{prose(seed, seed % 40)} {shared} {prose(-seed - 999, 30)}"
        for seed in range(200)
    ]
    texts += [prose("copied", 80)] * 100 + [
        "tick tock " * 20_000,
        "la " * 21,
        prose("long", 40_000),
        None,
        "",
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 20, group_rows=25)


def test_duplicates_are_emptied_unless_shorter_than_window(spark):
    text = prose("copied", 30)
    texts = [
        text,
        text.replace(" ", "\n"),
        f"{text} more",
        prose("just enough", 20),
        prose("short", 19),
        "",
        None,
    ] * 3
    assert_matches_reference(
        spark, list(zip(Random(0).sample(range(99), len(texts)), texts)), 20
    )


def test_removes_only_duplicated_text_when_doc_id_is_shared(spark):
    texts = [(1, "a b c"), (2, "a b c"), (2, "a b c"), (2, "x y z")]
    result = remove_repeated_passages(documents(spark, texts), window=3)
    assert_same_rows(
        result.select("doc_id", "text"), [(1, "a b c"), (2, ""), (2, ""), (2, "x y z")]
    )


def test_full_texts_are_shuffled_once(spark):
    result = remove_repeated_passages(
        stage(documents(spark, enumerate([prose(0, 30), prose(0, 40)] * 2)))
    )
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    shuffles = re.findall(
        r"ReusedExchange \[row#.*plan_id=(\d+)|plan_id=(\d+)\]\n.*Project \[.* AS row#",
        plan,
    )
    assert len(shuffles) > 1 and len(set(map("".join, shuffles))) == 1


def test_handles_edge_cases_and_preserves_remaining_whitespace(spark):
    texts = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, " x\ta b c\n\ny\nz "),
        (3, None),
        (4, ""),
        (5, "a b"),
    ]
    extra_cols = ("row", "anchors", "found", "spans", "digest", "start")
    result = remove_repeated_passages(
        with_extra_columns(documents(spark, texts), *extra_cols, "n_words"), window=3
    ).cache()
    expected = [
        (key, " x\ty\nz " if key == 2 else text, len(split_words(text)), 3 * (key == 2))
        for key, text in texts
    ]
    assert_same_rows(result.select("doc_id", "text", "n_words", "n_removed"), expected)
    assert rows(result.filter("doc_id = 2"), "removed_spans") == [
        ([{"start": 1, "end": 4}],)
    ]
    assert_extra_columns_preserved(result, *extra_cols)
    assert rows(remove_repeated_passages(documents(spark, []))) == []
