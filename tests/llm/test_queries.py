import ast
from pathlib import Path

import duckdb
import pytest

import farelake
from farelake.llm import queries
from tests.helpers import assert_same_rows, read_records, rows
from tests.llm.helpers import split_words


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["repeated passages", "nearest embeddings"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    with duckdb.connect() as connection:
        for name in queries.TABLES:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, corpus_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_url_verdicts_use_longest_matching_rule(spark, corpus_dir):
    verdicts = rows(
        queries.url_verdicts(spark, corpus_dir), "host", "path", "rule", "verdict"
    )
    assert len(verdicts) == len(read_records(corpus_dir, "pages"))
    for host, path, rule, verdict in verdicts:
        matching_rules = [
            (domain + prefix, action)
            for domain, prefix, action in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        assert (rule, verdict) == max(
            matching_rules,
            key=lambda candidate: len(candidate[0]),
            default=(None, verdict),
        )


def test_source_mix_allocates_full_word_budget_and_caps_repeats_at_three(
    spark, corpus_dir
):
    mix = rows(
        queries.source_mix(spark, corpus_dir),
        "doc_id",
        "size",
        "taken",
        "source",
        "target",
    )
    word_counts = {
        record["doc_id"]: len(split_words(record["text"]))
        for record in read_records(corpus_dir, "documents")
    }
    assert dict(row[:2] for row in mix) == word_counts
    assert sum(dict(row[3:] for row in mix).values()) == pytest.approx(
        sum(word_counts.values())
    )
    assert all(taken in (0, size, 2 * size, 3 * size) for _, size, taken, *_ in mix)


def test_core_library_does_not_import_llm_package():
    root = Path(farelake.__file__).parent
    for path in set(root.rglob("*.py")) - set((root / "llm").rglob("*.py")):
        tree = ast.parse(path.read_text())
        imports = (
            node
            for node in ast.walk(tree)
            if isinstance(node, ast.Import | ast.ImportFrom)
        )
        assert not any("llm" in ast.unparse(node) for node in imports), path
