"""Storage for a corpus as one token id stream, in grammar-compressed shards with random access.

A store is a folder with two entries:

``shards``
    Parquet files in stream order, with one row per shard of whole documents. ``part`` and
    ``offset`` locate the shard in the stream, and ``doc_ids`` and ``doc_tokens`` list its
    documents. ``rules``, ``lengths`` and ``sequence`` are the arrays of its ``Grammar``. Each is
    encoded as a one-byte header giving the integer width, followed by the byte planes from least
    to most significant.
``manifest.json``
    The vocabulary size, the tokenizer checksum, and each partition's start offset in the stream.
    It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import (
    Batches,
    build_binary_array,
    map_batches,
    sizes_to_offsets,
    iter_text_slices,
)
from riskloom.llm.grammar import Grammar
from riskloom.llm.memo import get_or_create_per_process
from riskloom.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    PieceEncoder,
    TokenizerFile,
    Vocabulary,
    make_cached_encoder,
)
from riskloom.sources.folders import Folder

SHARDS_DIR = "shards"
MANIFEST_FILE = "manifest.json"

_SHARD_SCHEMA = (
    "part int, offset bigint, stop bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, doc_tokens array<bigint>, rules binary, lengths binary, sequence binary"
)
# Each shard is a row of about 1 MB. Small row groups keep read batches small and seeks cheap.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_PIECES_PER_CALL = 500


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. Token ids are read as packed little-endian uint32 values."""

    folder: Folder
    n_terminals: int
    part_starts: np.ndarray

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: Folder,
        tokenizer: TokenizerFile,
        end_id: int = 0,
        shard_bytes: int = 4 * 2**20,
    ) -> TokenStore:
        """Tokenize the texts, append ``end_id`` to each, and write them by ascending ``doc_id``.

        Null ids sort first, and ties are broken by text hash. A shard holds about ``shard_bytes``
        of text; a longer document gets its own shard. The texts are shuffled once, and Spark's
        commit protocol prevents task retries from writing duplicate shards.
        """
        if folder.entries():
            raise FileExistsError(
                f"a token store needs a new folder, not {folder.path}"
            )
        n_terminals = len(Vocabulary.parse(tokenizer.content.value).tokens)
        if not 0 <= end_id < n_terminals:
            raise ValueError(f"the tokenizer has no id {end_id}")
        # Salt with the source partition id so range partitioning can split many identical rows.
        tiebreakers = [
            F.xxhash64("text").alias("content"),
            F.spark_partition_id().alias("origin"),
        ]
        sorted_df = (
            docs.select(F.col("doc_id").cast("bigint"), "text", *tiebreakers)
            .repartitionByRange("doc_id", "content", "origin")
            .sortWithinPartitions("doc_id", "content")
            .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        )
        writer = _ShardWriter(tokenizer, n_terminals, end_id, shard_bytes)
        folder.write(
            SHARDS_DIR,
            map_batches(sorted_df, writer.shards, _SHARD_SCHEMA),
            **_PARQUET_OPTIONS,
        )

        # Collects only one token count per write task.
        sizes = dict(
            folder.read(SHARDS_DIR, _SHARD_SCHEMA).groupBy("part").max("stop").collect()
        )
        starts = sizes_to_offsets(
            [sizes.get(part, 0) for part in range(max(sizes, default=-1) + 1)]
        )
        metadata = {
            "n_terminals": n_terminals,
            "tokenizer": tokenizer.checksum,
            "end_id": end_id,
        }
        folder.write_json(MANIFEST_FILE, {**metadata, "part_starts": starts.tolist()})
        return cls.open(folder)

    @classmethod
    def open(cls, folder: Folder) -> TokenStore:
        manifest = folder.finished_json(MANIFEST_FILE)
        if manifest is None:
            raise FileNotFoundError(f"{folder.path} holds no finished token store")
        return cls(folder, manifest["n_terminals"], np.array(manifest["part_starts"]))

    @property
    def n_tokens(self) -> int:
        return int(self.part_starts[-1])

    def documents(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Read ``doc_id``, stream offset ``start`` and ``ids`` for all or the given documents."""
        shards = self._shards()
        target_ids = None if doc_ids is None else set(doc_ids)
        if target_ids is not None:
            min_id = min(target_ids, default=0)
            max_id = max(target_ids, default=0)
            in_range = (F.col("first_doc_id") <= max_id) & (
                F.col("last_doc_id") >= min_id
            )
            target_ids_col = F.lit(sorted(target_ids)).cast("array<bigint>")
            shards = shards.filter(
                in_range & F.arrays_overlap("doc_ids", target_ids_col)
            )
        reader = _ShardReader(self.n_terminals, self.part_starts)
        schema = "doc_id bigint, start bigint, ids binary"
        return map_batches(
            shards, lambda batches: reader.documents(batches, target_ids), schema
        )

    def window(self, start: int, stop: int) -> DataFrame:
        """Read a range of the stream as one (``start``, ``ids``) row per overlapping shard."""
        shard_filter = F.lit(False)
        for part in np.flatnonzero(
            (self.part_starts[:-1] < stop) & (self.part_starts[1:] > start)
        ):
            part_start = int(self.part_starts[part])
            overlaps = (F.col("offset") < stop - part_start) & (
                F.col("stop") > start - part_start
            )
            shard_filter |= (F.col("part") == int(part)) & overlaps
        reader = _ShardReader(self.n_terminals, self.part_starts)
        return map_batches(
            self._shards().filter(shard_filter),
            lambda batches: reader.window(batches, start, stop),
            "start bigint, ids binary",
        )

    def _shards(self) -> DataFrame:
        return self.folder.read(SHARDS_DIR, _SHARD_SCHEMA)


@dataclass(frozen=True)
class _ShardWriter:
    tokenizer: TokenizerFile
    n_terminals: int
    end_id: int
    shard_bytes: int

    def shards(self, batches: Batches) -> Batches:
        encode = get_or_create_per_process(
            (_ShardWriter, self.tokenizer.checksum), self._encoder
        )
        offset = 0
        for batch in batches:
            first_row = 0
            for texts in iter_text_slices(batch["text"], self.shard_bytes):
                doc_ids = batch["doc_id"].slice(first_row, len(texts)).to_pylist()
                non_null_doc_ids = [
                    doc_id for doc_id in doc_ids if doc_id is not None
                ] or [None]
                ids, bounds = encode(texts)
                ids = np.insert(ids, bounds[1:], self.end_id)
                grammar = Grammar.compress(ids, self.n_terminals)
                yield pa.record_batch(
                    {
                        "part": batch["part"][:1],
                        "offset": [offset],
                        "stop": [offset + len(ids)],
                        "first_doc_id": pa.array(non_null_doc_ids[:1], pa.int64()),
                        "last_doc_id": pa.array(non_null_doc_ids[-1:], pa.int64()),
                        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                        "doc_tokens": [np.diff(bounds) + 1],
                        "rules": [_encode_byte_planes(grammar.rules.ravel())],
                        "lengths": [_encode_byte_planes(grammar.lengths)],
                        "sequence": [_encode_byte_planes(grammar.sequence)],
                    }
                )
                first_row = first_row + len(texts)
                offset = offset + len(ids)

    def _encoder(self) -> PieceEncoder:
        hf_tokenizer = Tokenizer.from_str(self.tokenizer.content.value)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        vocabulary = Vocabulary.parse(self.tokenizer.content.value)
        token_sizes = np.array([len(token) for token in vocabulary.tokens])

        def encode(pieces: list[bytes]) -> list[bytes]:
            """Tokenize in batches for speed, then split ids by piece using token byte lengths."""
            texts = [piece.decode(errors="replace") for piece in pieces]
            ids: list[int] = []
            for start in range(0, len(texts), _PIECES_PER_CALL):
                batch = [texts[start : start + _PIECES_PER_CALL]]
                options = {"is_pretokenized": True, "add_special_tokens": False}
                ids += hf_tokenizer.encode_batch_fast(batch, **options)[0].ids
            packed_ids = np.array(ids, TOKEN_ID_DTYPE)
            piece_offsets = sizes_to_offsets([len(text.encode()) for text in texts])
            bounds = sizes_to_offsets(token_sizes[packed_ids]).searchsorted(
                piece_offsets
            )
            return build_binary_array(packed_ids, bounds).to_pylist()

        return PieceEncoder(make_cached_encoder(encode), vocabulary.added)


@dataclass(frozen=True)
class _ShardReader:
    n_terminals: int
    part_starts: np.ndarray

    def documents(self, batches: Batches, target_ids: set[int] | None) -> Batches:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            grammar, bounds = self._grammar(shard), sizes_to_offsets(
                shard["doc_tokens"]
            )
            doc_ids = pa.array(shard["doc_ids"], pa.int64())
            starts = bounds[:-1]
            if target_ids is None:
                ids = build_binary_array(
                    grammar.expand().astype(TOKEN_ID_DTYPE, copy=False), bounds
                ).cast(pa.binary())
            else:
                indices = [
                    i
                    for i, doc_id in enumerate(shard["doc_ids"])
                    if doc_id in target_ids
                ]
                ids = [
                    _expand_to_packed_ids(grammar, bounds[i], bounds[i + 1])
                    for i in indices
                ]
                doc_ids = doc_ids.take(indices)
                starts = starts[indices]
            starts = self._start(shard) + starts
            yield pa.record_batch({"doc_id": doc_ids, "start": starts, "ids": ids})

    def window(self, batches: Batches, start: int, stop: int) -> Batches:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            offset = self._start(shard)
            ids = _expand_to_packed_ids(
                self._grammar(shard), start - offset, stop - offset
            )
            yield pa.record_batch({"start": [max(start, offset)], "ids": [ids]})

    def _start(self, shard: dict[str, Any]) -> int:
        return int(self.part_starts[shard["part"]]) + shard["offset"]

    def _grammar(self, shard: dict[str, Any]) -> Grammar:
        lengths = _decode_byte_planes(shard["lengths"])
        rules = _decode_byte_planes(shard["rules"]).reshape(2, len(lengths))
        return Grammar(
            self.n_terminals, rules, lengths, _decode_byte_planes(shard["sequence"])
        )


def _expand_to_packed_ids(grammar: Grammar, start: int, stop: int) -> bytes:
    return grammar.expand(start, stop).astype(TOKEN_ID_DTYPE).tobytes()


def _encode_byte_planes(values: np.ndarray) -> bytes:
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = [(values >> 8 * i).astype(np.uint8).tobytes() for i in range(width)]
    return b"".join([bytes([width]), *planes])


def _decode_byte_planes(encoded: bytes) -> np.ndarray:
    planes = np.split(np.frombuffer(encoded, np.uint8, offset=1), encoded[0])
    return sum(plane.astype(np.uint32) << 8 * i for i, plane in enumerate(planes))
