from itertools import takewhile
from random import Random

import corpus_pipeline
from farelake.llm import queries
from farelake.llm.line_dedup import drop_repeated_runs, remove_repeated_runs
from farelake.llm.suffix_array import build_suffix_array
from farelake.sources.tables import literal_table
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
    split_words,
)


def reference_line_dedup(texts, min_lines, min_chars):
    seen = set()
    for doc_id, text in sorted(texts):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ]
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(
                    lines[index] for index in nonblank_indices[first : last + 1]
                )
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed_indices.update(
                        range(nonblank_indices[first], nonblank_indices[last] + 1)
                    )
                seen.add(run)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ), len(removed_indices)


def test_suffix_ranks_and_common_prefixes_match_naive_sort(spark):
    rng = Random(0)
    sequences = [
        [1] * 13,
        [1, 2, 3],
        [2, 3],
        *(rng.choices([1, 2, 3], [6, 1, 1], k=20) for _ in range(6)),
    ]
    suffix_array = build_suffix_array(
        literal_table(
            spark, list(enumerate(sequences)), "sequence int, symbols array<long>"
        ),
        3,
    )

    suffix_by_position = {
        (key, offset): tuple(symbols[offset:])
        for key, symbols in enumerate(sequences)
        for offset in range(len(symbols))
    }
    sorted_suffixes = sorted(set(suffix_by_position.values()))
    assert_same_rows(
        suffix_array.suffixes,
        [
            (*position, sorted_suffixes.index(suffix) + 1)
            for position, suffix in suffix_by_position.items()
        ],
    )
    lcp_lengths = [
        len(list(takewhile(bool, map(int.__eq__, *pair))))
        for pair in zip([(), *sorted_suffixes], sorted_suffixes)
    ]
    assert_same_rows(suffix_array.common_prefixes, enumerate(lcp_lengths, 1))


def test_repeated_run_removal_matches_brute_force_with_many_duplicates(
    spark, assert_native
):
    rng = Random(1)
    lines = [*"abcdefg", "", " \t", "a longer line", "a line that is long enough alone"]
    texts = [
        "\n".join(
            rng.choice([*lines, f"once {rng.random()}"])
            for _ in range(rng.randrange(16))
        )
        for _ in range(120)
    ]
    texts += ["x\ny\nz"] * 60 + ["w\n" * 9, "p\nq", "p\nq"]
    texts = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    result = remove_repeated_runs(documents(spark, texts), min_lines=3, min_chars=14)
    assert_same_rows(
        result.select("doc_id", "text", "n_removed_lines"),
        reference_line_dedup(texts, 3, 14),
    )
    assert_native(result)


def test_keeps_only_first_occurrence_of_short_line(spark, tmp_path):
    texts = [
        (1, "a\none\nb"),
        (2, "two\na"),
        (3, "b\n\na\nthree"),
        (4, "c\nfour\nc"),
        (5, "b"),
    ]
    df = documents(spark, texts)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(1, "a\none\nb"), (2, "two"), (3, "\nthree"), (4, "c\nfour")]
    actual = sorted(queries.repeated_line_runs(spark, str(tmp_path)).collect())
    assert [(row.doc_id, row.text) for row in actual] == [*expected, (5, "")]
    assert [row.removed_runs for row in actual] == [
        [],
        [(1, 2)],
        [(0, 1), (2, 3)],
        [(2, 3)],
        [(0, 1)],
    ]
    assert_same_rows(
        corpus_pipeline.dedup_lines(spark, df, "").select("doc_id", "text"), expected
    )


def test_handles_edge_cases_and_very_long_documents(spark):
    long_text = "\n".join(f"line {index}" for index in range(30_000))
    unchanged = [(1, "a\nb"), (1, "a\nb"), (None, "a\nb"), (4, None), (5, "")]
    texts = [
        *unchanged,
        (2, "a\n\nb\n"),
        (3, f"{long_text}\na\nb\nend"),
        (6, "a\nalone"),
    ]
    extra_columns = ("row", "document", "runs", "line", "position")
    result = drop_repeated_runs(
        with_extra_columns(documents(spark, texts), *extra_columns)
    )
    assert_same_rows(
        result.select("doc_id", "text"),
        [*unchanged, (3, f"{long_text}\nend"), (6, "alone")],
    )
    assert_extra_columns_preserved(result, *extra_columns)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_runs(documents(spark, []))) == []
