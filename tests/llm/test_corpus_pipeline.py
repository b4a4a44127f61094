import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farelake.llm import queries
from farelake.sources.scratch import stage
from farelake.sources.tables import literal_table
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import assert_extra_columns_preserved, prose, with_extra_columns

EXTRA_COLUMNS = ("row", "kept", "runs", "fingerprint", "copies", "size")


def make_corpus(spark, texts):
    records = [
        (doc_id, text, None, None, len(text) if text else None)
        for doc_id, text in texts
    ]
    return with_extra_columns(
        literal_table(spark, records, queries.TABLES["documents"]), *EXTRA_COLUMNS
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    footer = f"{prose('footer', 8)}\n{prose('licence', 8)}"
    long_text = prose("long", 20_000)
    clean = [(seed, prose(seed, 60)) for seed in range(60)] + [
        (60, f"{prose(60, 60)}\n{footer}"),
        (61, long_text),
    ]
    clean += [clean[0], (None, prose("no id", 60))]
    # Synthetic cases: a duplicated footer, a near-duplicate, an exact duplicate and low-quality text.
    trimmed = (70, prose(70, 60))
    near_duplicate = (71, f"{long_text} More")
    duplicates = [(70, f"{trimmed[1]}\n{footer}"), near_duplicate, (72, clean[5][1])]
    low_quality = [(80, None), (81, ""), (82, prose(82, 60).replace(" ", "### "))]
    expected_by_stage = [
        clean + duplicates,
        [*clean, trimmed, near_duplicate],
        [*clean, trimmed],
        [*clean, trimmed],
    ]

    docs_df = make_corpus(spark, clean + duplicates + low_quality)
    *filters, (_, encode) = corpus_pipeline.PIPELINE_STAGES
    for (_, apply), expected in zip(filters, expected_by_stage, strict=True):
        input_df = docs_df
        docs_df = stage(apply(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars"),
            [(doc_id, text, len(text)) for doc_id, text in expected],
        )

    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.CORPUS_TOKENIZER)
    )
    encoded_df = encode(spark, docs_df, "")
    expected_tokens = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in expected_by_stage[-1]
    ]
    assert_same_rows(encoded_df.select("doc_id", "token_ids"), expected_tokens)
    assert_extra_columns_preserved(encoded_df, *EXTRA_COLUMNS)


@pytest.mark.parametrize(
    ("apply", "dropped"),
    [
        (corpus_pipeline.dedup_lines, {6}),
        (corpus_pipeline.dedup_near_copies, {2, 3, 6}),
        (corpus_pipeline.mix_sources, set()),
        (corpus_pipeline.encode_tokens, set()),
    ],
)
def test_downstream_stages_handle_rows_normally_filtered_upstream(
    spark, apply, dropped
):
    duplicate_text = prose("tied", 60)
    texts = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, None),
        (4, prose(4, 20_000)),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
    ]
    result = stage(apply(spark, make_corpus(spark, texts), ""))
    assert_same_rows(
        result.select("doc_id"),
        [(doc_id,) for doc_id, _ in texts if doc_id not in dropped],
    )
    assert_extra_columns_preserved(result, *EXTRA_COLUMNS)


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert rows(result) == []
