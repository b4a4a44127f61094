"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM (after Leonhardt et al., 2020).

Each text block is encoded as a feature vector of its tag path, hashed words and a few structural features. The
labeller processes the blocks in both directions, so every prediction has the whole page as context.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import log1p
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, shiftrightunsigned, xxhash64

from farelake.llm.batches import replace_column
from farelake.llm.html_blocks import Block, split_blocks
from farelake.llm.html_examples import (
    ARTICLE_MARKER,
    Example,
    labelled_by_markup,
    generate_synthetic_page,
)
from farelake.llm.lstm import SequenceLabeller

_CANDIDATES_PER_PAGE = 4
_PATH_VOCAB_SIZE = 256
_WORD_BUCKETS = 64
_NUM_NUMERIC_FEATURES = 8
_HIDDEN_SIZE = 32
_PAGES_PER_STEP = 24
_LEARNING_RATE = 0.02
_BLOCKS_PER_BATCH = 2**12
_FILLER_WORDS = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore.".split()


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network and its path token vocabulary. Out-of-vocabulary tokens are ignored."""

    vocabulary: dict[str, int]
    network: SequenceLabeller

    def in_article(self, pages: Sequence[list[Block]]) -> np.ndarray:
        """Return a boolean mask of predicted article blocks, concatenated across all pages."""
        embeddings = [
            self.network.embed(vectors)
            for blocks in pages
            for vectors in _vectorize_blocks(blocks, self.vocabulary)
        ]
        if not embeddings:
            return np.zeros(0, bool)
        return (
            self.network.logits(
                np.vstack(embeddings), np.array([len(blocks) for blocks in pages])
            )
            > 0
        )

    def main_texts(self, pages: Sequence[str | None]) -> list[str]:
        """Return the text of each page's article blocks, in order and joined by single spaces."""
        parsed_pages = [split_blocks(html or "") for html in pages]
        predictions = iter(self.in_article(parsed_pages))
        return [
            " ".join(block.text for block in blocks if next(predictions))
            for blocks in parsed_pages
        ]


def train_labeller(
    examples: Sequence[Example], steps: int = 500, seed: int = 0
) -> BlockLabeller:
    """Train a labeller on pages with labelled blocks. Deterministic for the same examples and seed."""
    examples = [(blocks, labels) for blocks, labels in examples if blocks]
    doc_freq = Counter(
        chain.from_iterable(
            set().union(*map(_get_path_tokens, blocks)) for blocks, _ in examples
        )
    )
    top_tokens = sorted(
        doc_freq.keys() - {ARTICLE_MARKER}, key=lambda token: (-doc_freq[token], token)
    )[:_PATH_VOCAB_SIZE]
    vocabulary = {token: index for index, token in enumerate(top_tokens)}
    pages = [
        (np.vstack(list(_vectorize_blocks(blocks, vocabulary))), np.float32(labels))
        for blocks, labels in examples
    ]
    rng = np.random.default_rng(seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            vectors, labels = zip(
                *(
                    pages[index]
                    for index in rng.integers(len(pages), size=_PAGES_PER_STEP)
                )
            )
            yield np.vstack(vectors), np.array(
                [len(page_labels) for page_labels in labels]
            ), np.concatenate(labels)

    network = SequenceLabeller.untrained(pages[0][0].shape[1], _HIDDEN_SIZE, rng)
    network.train(generate_batches(), steps, _LEARNING_RATE)
    return BlockLabeller(vocabulary, network)


def fit_labeller(
    pages: DataFrame,
    sample_size: int = 200,
    max_page_bytes: int = 2**16,
    layouts: int = 2000,
    seed: int = 0,
) -> BlockLabeller:
    """Train on a bounded sample of the ``html`` column, labelled from its markup, plus ``layouts`` synthetic pages.

    The sample is up to ``sample_size`` distinct pages of at most ``max_page_bytes``, selected by lowest hash so that
    it does not depend on partitioning. Synthetic pages reuse the sample's text, or placeholder text if it has none.
    """
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "html"), 1) / 2.0**63
    # Without a threshold, every partition would send a whole sample's worth of candidates.
    below_threshold = sample_key < _CANDIDATES_PER_PAGE * sample_size / max(
        pages.count(), 1
    )
    candidates = pages.select("html").filter(
        octet_length("html").between(1, max_page_bytes) & below_threshold
    )
    sample = [
        split_blocks(row.html)
        for row in candidates.distinct()
        .orderBy(sample_key)
        .limit(sample_size)
        .collect()
    ]
    corpus = [
        word
        for blocks in sample
        for block in blocks
        if not block.link_share
        for word in block.text.split()
    ]
    rng = Random(seed)
    synthetic_examples = [
        generate_synthetic_page(corpus or _FILLER_WORDS, rng) for _ in range(layouts)
    ]
    return train_labeller(
        [*filter(None, map(labelled_by_markup, sample)), *synthetic_examples], seed=seed
    )


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller | None = None
) -> DataFrame:
    """Replace the ``html`` column with ``text``, each page's main text. Extraction does not shuffle.

    By default the labeller is fitted to these pages. Each page is parsed in full, however long or malformed. Null,
    empty and article-free pages yield an empty string. Rows are processed independently, so duplicates are kept.
    """
    labeller = labeller or fit_labeller(pages)

    def extract_batch(html: pa.Array) -> list[pa.Array]:
        return [pa.array(labeller.main_texts(html.to_pylist()), pa.string())]

    return replace_column(pages, "html", "text string", extract_batch)


def _get_path_tokens(block: Block) -> frozenset[str]:
    return block.element.path | {f"<{block.element.tag}>"}


def _vectorize_blocks(
    blocks: list[Block], vocabulary: dict[str, int]
) -> Iterator[np.ndarray]:
    """Yield a page's features in bounded batches, one row per block: numeric features, hashed words, path tokens."""
    page_chars = sum(len(block.text) for block in blocks)
    for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
        batch = blocks[start : start + _BLOCKS_PER_BATCH]
        vectors = np.zeros(
            (len(batch), _NUM_NUMERIC_FEATURES + _WORD_BUCKETS + len(vocabulary)),
            np.float32,
        )
        numeric_features, word_features, path_features = np.hsplit(
            vectors, [_NUM_NUMERIC_FEATURES, _NUM_NUMERIC_FEATURES + _WORD_BUCKETS]
        )
        for row, block in enumerate(batch):
            hashes = np.fromiter(
                map(crc32, block.text.encode(errors="replace").lower().split()),
                np.int64,
            )
            word_features[row] = np.bincount(
                hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS
            ) / (len(hashes) + 4)
            path_features[
                row,
                [
                    vocabulary[token]
                    for token in _get_path_tokens(block)
                    if token in vocabulary
                ],
            ] = 1
            numeric_features[row] = (
                1,
                log1p(len(hashes)) / 2 - 1,
                block.link_share,
                log1p(block.element.depth) - 1,
                log1p(block.levels_up),
                log1p(block.levels_down),
                len(block.text) / page_chars,
                (block.element.container or block.element).child_chars / page_chars,
            )
        yield vectors
