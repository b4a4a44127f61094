"""Fingerprint sliding word windows by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's *anchor* is the minimum hash of its word n-grams, so identical windows have the same anchor. A *stretch*
is a span of consecutive windows that share an anchor. Processing is vectorized over the texts' Arrow buffer.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.batches import find_run_starts, to_utf8_buffer

_ANCHOR_WORDS = 8
_SEGMENT_WINDOWS = 256
# Golden ratio constant: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Stretches:
    """Parallel arrays holding each span's row index, anchor, starting word index and byte range in ``data``.

    ``periodic`` flags every span that contains a duplicate window, with occasional false positives.
    """

    rows: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    periodic: np.ndarray
    byte_ranges: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_size: int) -> "Stretches":
        """Compute the spans of all texts, in order. Every window belongs to exactly one span."""
        data, text_offsets = to_utf8_buffer(
            pc.binary_join_element_wise(
                texts.fill_null("").cast(pa.string()), " " * 8, ""
            )
        )
        in_word = (data > 0x20) | (data < 0x09) | ((data > 0x0D) & (data < 0x20))
        word_starts, word_ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        )
        anchors, repeat_positions = _compute_window_anchors(
            _hash_words(data, word_starts, word_ends), window_size
        )

        first_words = word_starts.searchsorted(text_offsets)
        rows = np.repeat(np.arange(len(texts)), np.diff(first_words))
        word_positions = np.arange(len(rows)) - first_words[rows]
        is_full_window = word_positions + window_size <= np.diff(first_words)[rows]
        bounds = np.append(
            find_run_starts(
                rows, is_full_window, anchors, word_positions // _SEGMENT_WINDOWS
            ),
            len(rows),
        )
        starts = bounds[:-1][is_full_window[bounds[:-1]]]
        ends = bounds[1:][is_full_window[bounds[:-1]]] + window_size - 1
        periodic = repeat_positions.searchsorted(ends) > repeat_positions.searchsorted(
            starts
        )
        byte_ranges = np.column_stack([word_starts[starts], word_ends[ends - 1]])
        return cls(
            rows[starts],
            anchors[starts],
            word_positions[starts],
            periodic,
            byte_ranges,
            data,
        )

    def texts(self, selection: np.ndarray) -> pa.Array:
        """Return the original text of the selected spans."""
        raw_bytes = self.data.tobytes()
        return pa.array(
            [
                raw_bytes[start:end]
                for start, end in self.byte_ranges[selection].tolist()
            ],
            pa.string(),
        )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word from its length and its first and last eight bytes."""
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    masks = _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
    head = uint64_view[starts] & masks
    tail = uint64_view[np.maximum(ends - 8, starts)] & masks
    hashes = (
        (head + (ends - starts).astype(np.uint64)) * _HASH_MULTIPLIER ^ tail
    ) * _HASH_MULTIPLIER
    return hashes ^ hashes >> np.uint64(32)


def _compute_window_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window starting at each word, and the positions of n-grams that recur in a window."""
    num_words = len(word_hashes)
    ngram_size = min(_ANCHOR_WORDS, window_size)
    padded = np.pad(word_hashes, (0, window_size))
    ngram_hashes = np.zeros(num_words + window_size - ngram_size + 1, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes += padded[shift : shift + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
    anchors = ngram_hashes[:num_words].copy()
    is_repeated = np.zeros(num_words, bool)
    for shift in range(window_size - ngram_size + 1):
        np.minimum(anchors, ngram_hashes[shift : shift + num_words], out=anchors)
        is_repeated |= (
            ngram_hashes[:num_words] == ngram_hashes[shift + 1 : shift + 1 + num_words]
        )
    return anchors.view(np.int64), np.flatnonzero(is_repeated)
