"""Loading of byte-level BPE tokenizer files, and text encoding over deduplicated pieces."""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from riskloom.llm.batches import build_binary_array, flatten_binary_array
from riskloom.llm.memo import WordCache

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Token ids are transferred and stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Tokenizer files map these bytes to the same code point, and the rest to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), start=256)
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

# Maps each piece of text to its packed token ids.
Encoder = Callable[[pa.LargeBinaryArray], pa.LargeBinaryArray]


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, merges as (left, right, result) ids, and added tokens."""

    tokens: Sequence[bytes]
    merges: Sequence[tuple[int, int, int]]
    added: dict[bytes, int]

    @classmethod
    def parse(cls, content: str) -> Vocabulary:
        """Parse a ``tokenizer.json``, raising ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(content)
        _validate_tokenizer_config(config)
        token_to_id = config["model"]["vocab"]
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            id_: text.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for text, id_ in token_to_id.items()
        }
        id_to_token.update({id_: token for token, id_ in added_tokens.items()})
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 1)],
            merges,
            added_tokens,
        )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE that leaves the text as it is can be used"
        )


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's content, broadcast so executors do not need a local copy."""

    checksum: str
    content: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> TokenizerFile:
        """Read and broadcast a local file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text("utf-8")
        _validate_tokenizer_config(json.loads(content))
        checksum = hashlib.sha256(content.encode()).hexdigest()
        return cls(checksum, spark.sparkContext.broadcast(content))


def _build_byte_set(members: Iterable[int], without: bytes = b"") -> bytes:
    return np.isin(np.arange(256), list({*members} - {*without})).tobytes()


def _in_byte_set(content: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(content.tobytes().translate(byte_set), bool)


def make_cached_encoder(encode: Callable[[list[bytes]], Iterable[bytes]]) -> Encoder:
    """Wrap an expensive encoding function in an ``Encoder`` that caches its results."""
    cache = WordCache(encode)
    return lambda pieces: pa.array(
        cache(pieces.to_numpy(zero_copy_only=False).tolist()), pieces.type
    )


class PieceEncoder:
    """Splits texts into word-sized pieces and encodes each distinct piece once.

    Splits occur only where byte-level BPE starts a new word regardless of context: at the last
    whitespace before a word, and between a letter or digit and punctuation. Added tokens are never
    split, so the ids are identical to those from encoding the whole text.
    """

    def __init__(self, encode: Encoder, added_tokens: Iterable[bytes]):
        self._encode = encode
        added_tokens = list(added_tokens)
        added_bytes = b"".join(added_tokens)
        added_first_bytes = bytes(token[0] for token in added_tokens)
        # UTF-8 lead bytes of all non-ASCII whitespace characters.
        space_lead_bytes = b"\xc2\xe1\xe2\xe3"
        self._space = _build_byte_set(string.whitespace.encode(), without=added_bytes)
        self._word = _build_byte_set(
            range(0x21, 0x100), without=space_lead_bytes + added_first_bytes
        )
        self._letter = _build_byte_set((string.ascii_letters + string.digits).encode())
        self._punctuation = _build_byte_set(
            string.punctuation.encode(), without=added_bytes
        )

    def __call__(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        content, text_offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        current_bytes = content[:-1]
        next_bytes = content[1:]
        is_boundary[: len(current_bytes)] = _in_byte_set(
            current_bytes, self._space
        ) & _in_byte_set(next_bytes, self._word)
        # Do not split at a text's trailing whitespace, even if the next text starts with a word.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= _in_byte_set(current_bytes, self._letter) & _in_byte_set(
            next_bytes, self._punctuation
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        pieces = build_binary_array(content, piece_offsets).dictionary_encode()
        ids, id_offsets = flatten_binary_array(
            self._encode(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[piece_offsets.searchsorted(text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )
