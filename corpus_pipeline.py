"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from farelake.llm import bpe, line_dedup, mixing, quality, simhash
from farelake.llm.queries import (
    CORPUS_TOKENIZER,
    SOURCE_WEIGHTS,
    read_corpus_table,
    resolve_tokenizer_path,
)
from farelake.session import configure
from farelake.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    configure(spark)
    return quality.drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, recompute ``n_chars`` and drop documents left with no words.

    Documents with no lines removed are kept, even if their text is null or empty.
    """
    configure(spark)
    return line_dedup.drop_repeated_runs(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Null and empty texts form one group; null ids are kept."""
    configure(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Upsampled rows keep their id."""
    configure(spark)
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), max_rate=3
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens."""
    configure(spark)
    # Use small slices because the executor heaps are still fully expanded after the earlier stages.
    encoded_df = bpe.encode(
        docs,
        bpe.BpeCodec.from_file(resolve_tokenizer_path(CORPUS_TOKENIZER)),
        slice_bytes=5 * 2**20,
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, staging each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in PIPELINE_STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
