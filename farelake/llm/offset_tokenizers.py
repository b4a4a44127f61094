"""Tokenizers that tell which code points each token covers, and keep each of some ``controls`` as one token.

Each holds the content of its file, so tasks need no access to the file itself.
"""

from base64 import b64decode
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The usual split of byte-level BPE. White space comes in bounded pieces, or a long run would exhaust the matcher.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"


class Tokens(NamedTuple):
    """Token ids, each with the first code point that it touches and the one after its last."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class JsonTokenizer:
    """Any tokenizer in the format of the ``tokenizers`` library, without its truncation, padding and framing."""

    definition: str
    controls: tuple[str, ...] = ()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.add_special_tokens(list(self.controls))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        return tokenizer

    @property
    def special_tokens(self) -> tuple[str, ...]:
        return tuple(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )

    def encode(self, text: str) -> Tokens:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int64).reshape(
            -1, 2
        )
        return Tokens(np.array(encoding.ids, np.int32), *offsets.T)

    def decode(self, ids: np.ndarray, skip_special_tokens: bool = True) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens)


@dataclass(frozen=True)
class RankTokenizer:
    """Byte-level BPE from a ``tiktoken`` rank file, several times as fast. The controls take the ids after the ranks."""

    definition: str
    controls: tuple[str, ...] = ()
    pattern: str = SPLIT_PATTERN

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        fields = self.definition.split()
        return dict(
            zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )

    @cached_property
    def _first_control(self) -> int:
        return max(self._ranks.values()) + 1

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        special = {
            control: rank
            for rank, control in enumerate(self.controls, self._first_control)
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=self.pattern,
            mergeable_ranks=self._ranks,
            special_tokens=special,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self._encoding.n_vocab, np.int64)
        lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        lengths[self._first_control :] = [
            len(control.encode()) for control in self.controls
        ]
        return lengths

    @property
    def special_tokens(self) -> tuple[str, ...]:
        return self.controls

    def encode(self, text: str) -> Tokens:
        """The tokens tile the text's bytes, so their lengths add up to their offsets."""
        ids = self._encoding.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        ).astype(np.int32)
        lengths = self._token_bytes[ids]
        ends = lengths.cumsum()
        code_points_begun = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return Tokens(
            ids, code_points_begun[ends - lengths] - 1, code_points_begun[ends - 1]
        )

    def decode(self, ids: np.ndarray, skip_special_tokens: bool = True) -> str:
        return self._encoding.decode(
            (ids[ids < self._first_control] if skip_special_tokens else ids).tolist()
        )


OffsetTokenizer = JsonTokenizer | RankTokenizer


def read_tokenizer(path: str) -> OffsetTokenizer:
    """The tokenizer in a ``.tiktoken`` rank file, or else in a ``tokenizers`` file."""
    kind = RankTokenizer if path.endswith(".tiktoken") else JsonTokenizer
    return kind(Path(path).read_text(encoding="utf-8"))
