"""Byte-level BPE encoding and decoding with a compiled tokenization automaton."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.automaton import TokenAutomaton
from riskloom.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    map_texts,
    spread,
)
from riskloom.llm.memo import get_or_create_per_process
from riskloom.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    PieceEncoder,
    TokenizerFile,
    Vocabulary,
)
from riskloom.llm.word_splitter import WordSplitter


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("bigint")


@dataclass(frozen=True)
class BpeCodec:
    """Column functions for BPE encoding and decoding that match the ``tokenizers`` library.

    Token ids are packed as little-endian uint32, so a training data loader can read them directly.
    No special tokens are inserted and there is no truncation or padding, but an added token that
    appears in the text is encoded as its id. Nulls are treated as empty. No shuffle is required,
    and the automaton is compiled once per process.
    """

    tokenizer: TokenizerFile

    def encode(self, text: Column | str) -> Column:
        return map_texts(text, lambda texts: self._compiled().encode(texts), "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        return map_texts(
            ids, lambda packed_ids: self._compiled().decode(packed_ids), "string"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._compiled().encode(texts)
            decoded = self._compiled().decode(ids.cast(pa.large_binary()))
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return map_texts(text, encode_and_decode, "ids binary, decoded string")

    def _compiled(self) -> CompiledBpe:
        return get_or_create_per_process(
            (CompiledBpe, self.tokenizer.checksum),
            lambda: CompiledBpe(Vocabulary.parse(self.tokenizer.content.value)),
        )


class CompiledBpe:
    """Executor-side tokenizer that encodes and decodes Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = TokenAutomaton(vocabulary)
        self._labels = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self._added = vocabulary.added
        longest_first = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._any_added = re.compile(b"|".join(longest_first) or b"(?!)")
        self._words = WordSplitter()
        self._pieces = PieceEncoder(self._encode_pieces, vocabulary.added)

    def encode(self, texts: pa.LargeBinaryArray) -> pa.BinaryArray:
        return build_binary_array(*self._pieces(texts)).cast(pa.binary())

    def decode(self, packed_ids: pa.LargeBinaryArray) -> pa.StringArray:
        """Decode packed ids by concatenating the bytes of each token."""
        content, offsets = flatten_binary_array(packed_ids)
        if np.any(offsets % TOKEN_ID_DTYPE.itemsize):
            raise ValueError(f"packed ids take {TOKEN_ID_DTYPE.itemsize} bytes each")
        ids = np.minimum(content.view(TOKEN_ID_DTYPE), len(self._labels) - 1)
        token_bytes, token_offsets = flatten_binary_array(self._labels.take(ids))
        texts = build_binary_array(
            token_bytes, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_pieces(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        content, bounds = flatten_binary_array(_as_valid_utf8(pieces))
        starts, stops, added_ids = self._find_added(content.tobytes(), bounds)
        offsets = self._words.offsets(content, np.concatenate([bounds, starts, stops]))
        ids, id_offsets = self._automaton.encode_all(
            build_binary_array(content, offsets)
        )
        starts, stops, bounds = (
            id_offsets[offsets.searchsorted(positions)]
            for positions in (starts, stops, bounds)
        )
        # Replace the regular tokens that cover each added token with the added token's id.
        ids[starts] = added_ids
        match_indices, relative_positions = spread(stops - starts - 1)
        drop_indices = starts[match_indices] + 1 + relative_positions
        return build_binary_array(
            np.delete(ids, drop_indices), bounds - drop_indices.searchsorted(bounds)
        )

    def _find_added(self, content: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return the starts, stops and ids of added tokens that do not cross a piece boundary."""
        spans, end = [], 0
        while first_match := self._any_added.search(content, end):
            end = int(bounds[bounds.searchsorted(first_match.start(), "right")])
            matches = self._any_added.finditer(content, first_match.start(), end)
            spans += [(*match.span(), self._added[match[0]]) for match in matches]
        return np.array(spans, np.int64).reshape(-1, 3).T


def _as_valid_utf8(values: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    try:
        values.cast(pa.large_string())
        return values
    except pa.ArrowInvalid:
        sanitized = [
            value.decode(errors="replace").encode() for value in values.to_pylist()
        ]
        return pa.array(sanitized, values.type)
