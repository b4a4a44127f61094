"""Chat formatting with loss masks that are aligned to tokens by their offsets.

Each conversation is rendered in full and encoded once, so its tokens are exactly those the model will see. Turn
character spans are then matched to token spans by binary search.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from farelake.llm.batches import slice_batches, replace_column
from farelake.llm.columns import null_as_empty
from farelake.llm.offset_tokenizers import OffsetTokenizer, read_tokenizer
from farelake.operators.scaling import spread_by

Turn = tuple[str, str]

_TURNS_PER_BATCH = 2**10
_AUDIT_SCHEMA = "turns array<struct<role:string,text:string>>, loss_text string"
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit each role's text. Unknown roles are written by name using ``other_role``.

    Text is escaped by doubling backslashes and inserting one after the first character of each control string, so
    it cannot open or close a turn. ``reserved`` lists extra strings to escape, such as a tokenizer's special tokens.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    opening: str = "<s>"
    reserved: tuple[str, ...] = ()

    @cached_property
    def controls(self) -> list[str]:
        """All control strings, longest first."""
        controls = {self.opening, *self.other_role, *self.reserved}.union(
            *self.markers.values()
        )
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        return sorted(controls, key=lambda control: (-len(control), control))

    @cached_property
    def _any_control(self) -> str:
        return "|".join(map(re.escape, self.controls))

    @cached_property
    def _escaped(self) -> re.Pattern:
        """Pattern matching a backslash or the first character of a control string."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self._escaped.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int, int]]]:
        """Return the rendered conversation and each turn's (text start, text end, closing marker end) offsets."""
        parts = [self.opening]
        spans = []
        length = len(self.opening)
        for role, text in turns:
            prefix, separator, suffix = self.other_role
            open_marker, close_marker = self.markers.get(role) or (
                prefix + self.escape(role) + separator,
                suffix,
            )
            start = length + len(open_marker)
            end = start + len(body := self.escape(text))
            length = end + len(close_marker)
            parts += [open_marker, body, close_marker]
            spans.append((start, end, length))
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by ``render`` back into turns."""
        role_by_marker = {
            open_marker: role for role, (open_marker, _) in self.markers.items()
        }
        parts = iter(
            re.split(f"({self._any_control})", formatted.removeprefix(self.opening))[1:]
        )
        turns = []
        for open_marker, text in zip(parts, parts):
            role = role_by_marker.get(open_marker)
            if role is None:
                role, _, text = self.unescape(text), next(parts), next(parts)
            turns.append((role, self.unescape(text)))
            next(parts), next(parts)
        return turns


@dataclass(frozen=True)
class ChatFormat:
    """A template paired with a tokenizer that encodes each control string as one token, so no token spans two turns.

    The loss mask covers the text of ``loss_roles`` turns, plus their closing markers if ``learn_to_stop`` is set.
    """

    tokenizer: OffsetTokenizer
    template: ChatTemplate
    loss_roles: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False

    @classmethod
    def from_file(
        cls, path: str, template: ChatTemplate = ChatTemplate(), **options
    ) -> "ChatFormat":
        """Load a tokenizer file on the driver. Round-trip decoding requires a lossless tokenizer."""
        tokenizer = read_tokenizer(path)
        template = replace(
            template, reserved=template.reserved + tokenizer.special_tokens
        )
        return cls(
            replace(tokenizer, controls=tuple(template.controls)), template, **options
        )

    def encode(self, turns: Sequence[Turn]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered text, its token ids, and a mask of the tokens that overlap a loss span."""
        formatted, spans = self.template.render(turns)
        tokens = self.tokenizer.encode(formatted)
        loss_spans = np.array(
            [span for span, (role, _) in zip(spans, turns) if role in self.loss_roles]
        ).reshape(-1, 3)
        starts = loss_spans[:, 0]
        ends = loss_spans[:, 2 if self.learn_to_stop else 1]
        # The first span that ends after a token starts is the only one that can overlap it.
        span_indices = ends.searchsorted(tokens.starts, "right")
        return (
            formatted,
            tokens.ids,
            np.append(starts, len(formatted))[span_indices] < tokens.ends,
        )

    def loss_text(self, token_ids: Sequence[int], loss_mask: Sequence[bool]) -> str:
        """Decode the tokens selected by the loss mask into unescaped text without markers."""
        ids = np.asarray(token_ids)
        run_bounds = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False))
        decoded = (
            self.tokenizer.decode(ids[start:end])
            for start, end in run_bounds.reshape(-1, 2)
        )
        return "".join(map(self.template.unescape, decoded))


def format_conversations(turns_df: DataFrame, chat: ChatFormat) -> DataFrame:
    """Return one row per ``conv_id`` with the ``formatted`` text, its ``token_ids`` and their ``loss_mask``.

    Turns are ordered by ``turn`` (nulls last), then ``role`` and ``text``. A null role or text is treated as empty,
    duplicate rows are kept, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    Nothing is truncated: each conversation is a single value, so it must fit in one task's memory.
    """
    turn = struct(
        col("turn").isNull(),
        "turn",
        null_as_empty("role").alias("role"),
        null_as_empty("text").alias("text"),
    )
    by_conversation = spread_by(
        turns_df.select("conv_id", turn.alias("turn")), "conv_id"
    ).groupBy("conv_id")
    conversations_df = by_conversation.agg(
        sort_array(collect_list("turn")).alias("turns")
    )

    def encode_batch(batch: pa.Array) -> list[pa.Array]:
        results = [
            chat.encode([(row["role"], row["text"]) for row in rows])
            for rows in batch.to_pylist()
        ]
        texts, ids, masks = zip(*results)
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, np.concatenate(values))
            for values in (ids, masks)
        )
        return [pa.array(texts, pa.string()), *list_arrays]

    result_schema = "formatted string, token_ids array<int>, loss_mask array<boolean>"
    return replace_column(
        conversations_df, "turns", result_schema, encode_batch, _TURNS_PER_BATCH
    )


def audit_conversations(formatted_df: DataFrame, chat: ChatFormat) -> DataFrame:
    """Return ``conv_id`` and ``formatted`` with the parsed ``turns`` and decoded ``loss_text`` for auditing."""
    passthrough_df = formatted_df.select("conv_id", "formatted")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "formatted"):
            conv_ids, texts, token_ids, masks = batch.columns
            turns = pa.array(
                [chat.template.parse(text) for text in texts.to_pylist()], _TURNS_TYPE
            )
            arrays = (
                (row.values.to_numpy(zero_copy_only=False) for row in column)
                for column in (token_ids, masks)
            )
            loss_texts = pa.array(map(chat.loss_text, *arrays), pa.string())
            yield pa.record_batch(
                [conv_ids, texts, turns, loss_texts],
                ["conv_id", "formatted", "turns", "loss_text"],
            )

    input_df = formatted_df.select(*passthrough_df.columns, "token_ids", "loss_mask")
    return input_df.mapInArrow(
        decode_batches, f"{passthrough_df.schema.toDDL()}, {_AUDIT_SCHEMA}"
    )
