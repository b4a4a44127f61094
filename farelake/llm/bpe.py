"""Byte-pair encoding and decoding that loads a ``tokenizers`` JSON file and matches that library's output.

Each task processes its partition in slices. It splits the texts into words, deduplicates them, and applies the
merges to all distinct words at once using a pair occurrence index. The distinct words are preprocessed with the
file's normalizer and pre-tokenizer; the library's BPE model is never used.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from farelake.llm.batches import replace_column, to_utf8_buffer
from farelake.llm.bpe_merges import Merges

_SLICE_BYTES = 14 * 2**20
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_PROBE_TEXT = "It's  two words,\n\n and 12 more.\nEnd "


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its byte-level vocabulary character: itself if visible, else a code point from U+0100 up."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(fallback_code_points))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class BpeCodec:
    """Byte-level BPE encoder and decoder, with an optional end-of-word suffix."""

    preparation: str
    added_tokens: dict[str, int]
    symbol_ids: np.ndarray
    merges: Merges
    spellings: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str) -> "BpeCodec":
        """Load a tokenizer file on the driver. Raises ``ValueError`` for options whose output cannot be reproduced."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        vocab = config["model"]["vocab"]
        decoder_type = (config["decoder"] or {}).get("type")
        unsupported = [option for option in _MODEL_OPTIONS if model.get(option)]
        unsupported += [
            option
            for option in _TOKEN_OPTIONS
            for token in config["added_tokens"]
            if token[option]
        ]
        unsupported += [
            token["content"]
            for token in config["added_tokens"]
            if re.search(r"\s", token["content"])
        ]
        is_byte_level = decoder_type in (None, "ByteLevel") and "ByteLevel" in str(
            config["pre_tokenizer"]
        )
        if model["type"] != "BPE" or not is_byte_level:
            unsupported.append("anything but byte-level BPE")
        if unsupported:
            raise ValueError(
                f"{path} uses what is not supported: {', '.join(unsupported)}"
            )

        alphabet = _bytes_to_unicode()
        symbol_ids = np.zeros((2, 0x200), np.int32)
        for is_word_end, suffix in enumerate(
            ("", model.get("end_of_word_suffix") or "")
        ):
            symbol_ids[is_word_end, list(map(ord, alphabet))] = [
                vocab[char + suffix] for char in alphabet
            ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = Merges.in_order(
            [tuple(vocab[token] for token in (*pair, "".join(pair))) for pair in pairs]
        )

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unicode_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes: list[bytes | None] = [None] * (
            max((vocab | added_tokens).values()) + 1
        )
        for token, token_id in (vocab | added_tokens).items():
            use_byte_decoder = decoder_type and unicode_to_byte.keys() >= set(
                map(ord, token)
            )
            token_bytes[token_id] = (
                token.translate(unicode_to_byte).encode("latin-1")
                if use_byte_decoder
                else token.encode()
            )

        preprocessor_json = json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
        codec = cls(
            preprocessor_json,
            added_tokens,
            symbol_ids,
            merges,
            pa.array(token_bytes, pa.binary()),
            b"" if decoder_type else b" ",
        )
        if (
            codec._pieces([_PROBE_TEXT])[0]
            != codec._pieces(
                _split_before_whitespace(pa.array([_PROBE_TEXT]))[0].to_pylist()
            )[0]
        ):
            raise ValueError(f"{path} lets tokens reach across the end of a word")
        return codec

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Null gives an empty list; added-token strings map directly to their ids."""
        chunks, text_offsets = _split_before_whitespace(texts)
        dict_encoded = chunks.dictionary_encode()
        pre_tokens, chunk_offsets = self._pieces(dict_encoded.dictionary.to_pylist())
        pre_token_to_index: dict[str | int, int] = {}
        indices = pa.array(
            [
                pre_token_to_index.setdefault(token, len(pre_token_to_index))
                for token in pre_tokens
            ],
            pa.int32(),
        )
        ids, pre_token_offsets = self.merges.apply(
            *self._symbols(list(pre_token_to_index))
        )
        ids_by_pre_token = pa.ListArray.from_arrays(
            pre_token_offsets.astype(np.int32), ids
        )
        return _gather_and_concat(
            _gather_and_concat(ids_by_pre_token, indices, chunk_offsets),
            dict_encoded.indices,
            text_offsets,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including added tokens. Null and unknown ids are skipped."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(token_ids).fill_null(0).to_numpy())]
        )
        if token_bytes.null_count:
            offsets = np.concatenate(
                [[0], np.cumsum(token_bytes.is_valid().to_numpy(zero_copy_only=False))]
            )[offsets]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), token_bytes.drop_null()),
            self.separator,
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )

    @cached_property
    def _stages(self) -> Tokenizer:
        return Tokenizer.from_str(self.preparation)

    def _pieces(self, chunks: list[str]) -> tuple[list[str | int], list[int]]:
        """Pre-tokenize the chunks, returning the pre-tokens (added tokens as ids) and each chunk's offset into them."""
        normalize = (
            self._stages.normalizer.normalize_str if self._stages.normalizer else str
        )
        pre_tokenize = self._stages.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        split_on_added_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        pre_tokens, offsets = [], [0]
        for chunk in chunks:
            for i, part in enumerate(split_on_added_tokens(chunk)):
                if i % 2:
                    pre_tokens.append(self.added_tokens[part])
                else:
                    pre_tokens += [token for token, _ in pre_tokenize(normalize(part))]
            offsets.append(len(pre_tokens))
        return pre_tokens, offsets

    def _symbols(self, pre_tokens: list[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of single-byte token ids and each pre-token's offset into it."""
        added_indices = [
            i for i, token in enumerate(pre_tokens) if isinstance(token, int)
        ]
        token_strings = (
            ["\0" if isinstance(token, int) else token for token in pre_tokens]
            if added_indices
            else pre_tokens
        )
        offsets = np.cumsum([0, *map(len, token_strings)])
        code_points = np.frombuffer("".join(token_strings).encode("utf-16-le"), "<u2")
        symbols = self.symbol_ids[0, code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self.symbol_ids[1, code_points[last_indices]]
        symbols[offsets[added_indices]] = [pre_tokens[i] for i in added_indices]
        return symbols, offsets


def encode(
    docs: DataFrame, codec: BpeCodec, slice_bytes: int = _SLICE_BYTES
) -> DataFrame:
    """Encode the full ``text`` of each row and replace it with ``token_ids``, without a shuffle.

    No special tokens, truncation or padding are applied. Null or empty text has no ids, and duplicate rows are kept.
    One index covers ``slice_bytes`` of text: larger slices repeat less work but use about 20x their size in memory.
    """
    return replace_column(
        docs,
        "text",
        "token_ids array<int>",
        lambda texts: [codec.encode(texts)],
        slice_bytes,
    )


def decode(encoded_df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``. Null ids give an empty string; unknown ids are skipped."""
    return replace_column(
        encoded_df,
        "token_ids",
        "text string",
        lambda token_ids: [codec.decode(token_ids)],
    )


def encode_and_decode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Like ``encode``, but also add a ``decoded`` column, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    return replace_column(
        docs, "text", "token_ids array<int>, decoded string", round_trip, _SLICE_BYTES
    )


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: Sequence[int]
) -> pa.ListArray:
    """Gather ``lists`` at ``indices`` and concatenate them within each range defined by ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed that follows a known non-whitespace character.

    These are the visible ASCII characters and U+00C0 to U+07FF. Returns the chunks and each text's offset into them.
    """
    data, text_offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[:-1] &= (data == 0x20) | (data == 0x0A)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return chunks, offsets.searchsorted(text_offsets)
