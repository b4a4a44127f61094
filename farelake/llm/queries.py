"""Queries that run each operator on the Parquet tables ``documents``, ``pages``, ``embeddings`` and ``conversations``.

Texts and token ids are reported as counts and SHA-256 digests, which makes two runs cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from farelake.errors import InputError
from farelake.llm import (
    bpe,
    chat,
    html_extraction,
    line_dedup,
    mixing,
    quality,
    simhash,
    substring_dedup,
    top_k_search,
    url_filters,
)
from farelake.llm.columns import words
from farelake.session import configure
from farelake.sources.tables import literal_table, get_table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
CORPUS_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = [
    ("net", "/", url_filters.BLOCK),
    ("example.net", "/en/", url_filters.ALLOW),
    ("example.com", "/de/", url_filters.BLOCK),
    ("org", "/fr/", url_filters.ALLOW),
]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLES[table_name])
        .parquet(get_table_path(data_dir, table_name))
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(tokenizer_dir, filename)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    extracted = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = bpe.BpeCodec.from_file(
        resolve_tokenizer_path(CORPUS_TOKENIZER, tokenizer_dir)
    )
    return bpe.encode_and_decode(_read_document_texts(spark, data_dir), codec).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(concat_ws(" ", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on the rules matching its URL or an alias."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = literal_table(spark, URL_RULES, "host string, path string, action string")
    links = url_filters.extract_declared_links(pages).unionByName(
        url_filters.derive_normalized_links(pages)
    )
    return url_filters.apply_url_rules(
        pages.select("page_id", "url"), rules, links
    ).drop("url")


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, along with the removed line ranges."""
    return line_dedup.remove_repeated_runs(_read_document_texts(spark, data_dir))


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest document id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        _read_document_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(
        documents,
        mixing.assign_round_robin_weights(documents, SOURCE_WEIGHTS),
        max_rate=3,
    )
    sampled_words = col("size") * col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word passages, and hash the remaining words."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_document_texts(spark, data_dir), window=20
    )
    remaining_text = concat_ws(" ", words("text"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_text).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
phrased AS (SELECT *, string_agg(word, ' ') OVER (along ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
            FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
judged AS (SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS again
           FROM phrased),
covered AS (SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k_search.quantize("embedding", 256).alias("vector")
    )
    return top_k_search.search_top_k(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, then count and hash the turns and loss text recovered from the formatted output alone."""
    chat_format = chat.ChatFormat.from_file(
        resolve_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir)
    )
    audited = chat.audit_conversations(
        chat.format_conversations(turns, chat_format), chat_format
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return audited.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        _sha256(col("loss_text")).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    document_stats = quality.add_text_statistics(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("text")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.evaluate_quality(document_stats).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
