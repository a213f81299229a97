"""Find near-duplicate embeddings with a quantized prefilter and exact cosine verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    Batches,
    build_binary_array,
    flatten_binary_array,
    map_batches,
    map_groups,
)
from riskloom.llm.components import UnionFind, with_component_leader
from riskloom.llm.rotation_codes import QuantizedVectors
from riskloom.llm.rows import hash128
from riskloom.operators.skew import skew_join
from riskloom.sources.folders import materialize

_CODE_SCHEMA = "signs binary, factor float, levels binary, step float, bands binary"
_CODE_COLUMNS = (*QuantizedVectors._fields, "bands")
_MIN_BAND_BITS = 6
_TARGET_BUCKET_SIZE = 64
_CELLS_PER_STEP = 2**20


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links same-label vectors whose double-precision cosine similarity is at least ``threshold``.

    1. Exact duplicates are merged, and the distinct vectors are encoded as ``QuantizedVectors``.
    2. Only the codes are shuffled into buckets, using banded random-hyperplane LSH. Band width
       grows with the largest label's row count, so buckets of unrelated vectors stay a constant
       size. A bucket that near-duplicates push above ``tile_rows`` is split into tiles that
       together cover all of its pairs.
    3. Each pair's similarity is estimated in the first band where it collides. Full vectors are
       fetched for an exact comparison only if the upper confidence bound reaches the threshold.
    4. Each tile returns link counts and a spanning forest instead of the individual pairs.

    There are no false positives. The false negative probability for a pair at the threshold is at
    most ``miss_risk`` at any dataset size, and far lower for more similar pairs.
    """

    threshold: float = 0.98
    miss_risk: float = 1e-6
    tile_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.miss_risk < 1 and self.tile_rows > 0
        ):
            raise ValueError(
                f"threshold and risk must lie in (0, 1), and tiles hold rows: {self}"
            )

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Return ``n_links, component_id, kept`` for each ``vec_id, embedding, label`` row.

        ``component_id`` is the smallest id in the connected component. A vector has no links if it
        or its label is null, if it is all zeros, or if any element is null or non-finite. Vectors
        of different dimensions are not compared. Duplicate rows count as separate vectors linked to
        each other. A row with a null id is ``kept`` only if its component has no non-null id.
        """
        vector = F.col("embedding")
        infinity = F.lit(math.inf)
        is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < infinity))
        is_valid = F.isnotnull("label") & is_finite & F.exists(vector, lambda x: x != 0)
        keyed_df = vectors.select(
            "vec_id",
            "embedding",
            F.when(is_valid, hash128(F.col("label"), vector)).alias("key"),
            F.xxhash64("label", F.size(vector)).alias("scope"),
        )
        search = self._search(vectors)
        points = search.points(keyed_df.filter(F.isnotnull("key")))
        edges = materialize(search.links(points))

        with_leaders = with_component_leader(
            points.select("node", "first", "key", "copies"), edges
        )
        with_counts = with_leaders.join(
            edges.groupBy("node").agg(F.sum("n").alias("n")), "node", "left"
        )
        n_links = F.col("copies") - 1 + F.coalesce("n", F.lit(0))
        results_by_key = materialize(
            with_counts.select("key", n_links.alias("n_links"), "leader")
        )
        component_id = F.coalesce("leader", "vec_id")
        return skew_join(
            keyed_df.select("vec_id", "key"), results_by_key, "key", "left"
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    def _search(self, vectors: DataFrame) -> _SimilaritySearch:
        """Choose LSH parameters, splitting ``miss_risk`` evenly between banding and confidence bounds."""
        max_label_count = (
            vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 1
        )
        band_bits = max(
            _MIN_BAND_BITS, math.ceil(math.log2(max_label_count / _TARGET_BUCKET_SIZE))
        )
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** band_bits
        n_bands = math.ceil(math.log(self.miss_risk / 2) / math.log1p(-collision_prob))
        return _SimilaritySearch(self, band_bits, n_bands)


@dataclass(frozen=True)
class _SimilaritySearch:
    settings: EmbeddingDedup
    band_bits: int
    n_bands: int

    @property
    def band_bytes(self) -> int:
        return next(size for size in (1, 2, 4, 8) if 8 * size >= self.band_bits)

    def points(self, keyed_df: DataFrame) -> DataFrame:
        """Deduplicate and encode the vectors, materializing the result to keep node ids stable."""
        distinct_df = keyed_df.groupBy("key", "scope").agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
        )
        nodes = distinct_df.withColumn("node", F.monotonically_increasing_id())
        schema = ", ".join(
            [*(f"{name} {dtype}" for name, dtype in nodes.dtypes), _CODE_SCHEMA]
        )
        return materialize(map_batches(nodes, self.encode, schema))

    def links(self, points: DataFrame) -> DataFrame:
        """Return (``node``, ``other``) edges, where ``n`` is the node's link count within a tile."""
        tiles = self._tiles(points.select("node", "scope", *_CODE_COLUMNS))
        candidates = map_groups(
            tiles, "tile", self.screen, "tile long, band int, side int, node long"
        )
        with_vectors = candidates.join(points.drop("key", "scope", "first"), "node")
        return map_groups(
            with_vectors, "tile", self.confirm, "node long, other long, n long"
        )

    def _tiles(self, codes: DataFrame) -> DataFrame:
        """Replicate each code per band and tile. A tile is one block of a bucket or a pair of blocks.

        ``side`` is 0 in a single-block tile. Otherwise it is -1 or 1 to identify the block.
        """
        band = F.explode(F.sequence(F.lit(0), F.lit(self.n_bands - 1)))
        band_key = F.substring(
            "bands", F.col("band") * self.band_bytes + 1, self.band_bytes
        )
        banded_df = codes.withColumn("band", band)
        bucketed_df = banded_df.withColumn(
            "bucket", F.xxhash64("scope", "band", band_key)
        )
        required_blocks = F.ceil(F.count("*") / self.settings.tile_rows).alias("pieces")
        hot_buckets = materialize(
            bucketed_df.groupBy("bucket")
            .agg(required_blocks)
            .filter(F.col("pieces") > 1)
        )

        n_blocks = F.coalesce("pieces", F.lit(1))
        other_block = F.col("partner")
        block = F.pmod(F.xxhash64("node"), n_blocks)
        joined_df = skew_join(bucketed_df, hot_buckets, "bucket", "left")
        return joined_df.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        ).select(
            F.xxhash64(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.signum(block - other_block).cast("int").alias("side"),
            "band",
            "node",
            *_CODE_COLUMNS,
        )

    def encode(self, batches: Batches) -> Batches:
        for input_batch in batches:
            dims = input_batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                batch = input_batch.filter(dims == dim)
                unit_vectors = _l2_normalise(batch["embedding"])
                row_seeds = _to_numpy_array(batch["key"]).view(np.uint64)[:, 0]
                codes = QuantizedVectors.of(unit_vectors, self.settings.seed, row_seeds)
                rng = np.random.default_rng([self.settings.seed, 1])
                sign_bits = (
                    unit_vectors @ rng.normal(size=(dim, self.n_bands * self.band_bits))
                    > 0
                )
                bits_by_band = sign_bits.reshape(
                    len(unit_vectors), self.n_bands, self.band_bits
                )
                band_keys = bits_by_band @ (1 << np.arange(self.band_bits))
                for name, values in zip(
                    _CODE_COLUMNS, [*codes, band_keys.astype(f"<u{self.band_bytes}")]
                ):
                    batch = batch.append_column(name, _to_arrow_array(values))
                yield batch

    def screen(self, rows: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        """Return the rows of each tile that are in a candidate pair and need their full vectors."""
        is_candidate = np.zeros(len(rows), bool)
        for start, _, left, right in self._doubtful_pairs(rows, bounds):
            is_candidate[start + left] = is_candidate[start + right] = True
        return rows.select(["tile", "band", "side", "node"]).filter(is_candidate)

    def confirm(self, rows: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        roots = nodes.copy()
        counts = np.zeros(len(rows), np.int64)
        for start, stop, left, right in self._doubtful_pairs(rows, bounds):
            is_match = (
                _cosine_similarities(rows["embedding"][start:stop], left, right)
                >= self.settings.threshold
            )
            left = left[is_match]
            right = right[is_match]
            union_find = UnionFind(stop - start)
            union_find.join(left, right)
            roots[start:stop] = nodes[start + union_find.roots]
            np.add.at(counts, start + left, copies[start + right])
            np.add.at(counts, start + right, copies[start + left])
        return pa.record_batch({"node": nodes, "other": roots, "n": counts}).filter(
            counts > 0
        )

    def _doubtful_pairs(
        self, rows: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield each tile's bounds and the tile-relative index pairs that pass the prefilter."""
        threshold = self.settings.threshold
        risk = self.settings.miss_risk / 2
        sides, band_indices, nodes = (
            rows[name].to_numpy() for name in ("side", "band", "node")
        )
        columns = [rows[name] for name in _CODE_COLUMNS]
        for start, stop in pairwise(bounds.tolist()):
            side = sides[start:stop]
            left_rows = np.flatnonzero(side <= 0)
            right_rows = np.flatnonzero(side >= 0)
            if stop - start < 2 or not (len(left_rows) and len(right_rows)):
                continue
            *fields, bands = (_to_numpy_array(column[start:stop]) for column in columns)
            codes = QuantizedVectors(*fields).take(left_rows)
            queries = QuantizedVectors(*fields).take(right_rows)
            upper_bounds = codes.estimates(queries) + codes.error_bounds(
                queries, threshold, risk
            )
            left, right = np.nonzero(upper_bounds >= threshold)
            left, right = left_rows[left], right_rows[right]
            # A single-block tile estimates each pair in both directions, so keep only one.
            is_new_pair = (side[left] != 0) | (
                nodes[start + left] < nodes[start + right]
            )
            for band_keys in bands.view(f"<u{self.band_bytes}").T[
                : band_indices[start]
            ]:
                if not is_new_pair.any():
                    break
                left = left[is_new_pair]
                right = right[is_new_pair]
                is_new_pair = band_keys[left] != band_keys[right]
            yield start, stop, left[is_new_pair], right[is_new_pair]


def _to_arrow_array(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    return build_binary_array(
        values.ravel(), values.shape[1] * np.arange(len(values) + 1)
    ).cast(pa.binary())


def _to_numpy_array(column: pa.Array) -> np.ndarray:
    """Convert floats to a 1-D array, or equal-length binary values to a 2-D byte array."""
    if pa.types.is_floating(column.type):
        return column.to_numpy()
    return flatten_binary_array(column.cast(pa.large_binary()))[0].reshape(
        len(column), -1
    )


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return float64 rows scaled by powers of two to avoid overflow or underflow when squared."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: pa.ListArray) -> np.ndarray:
    rows = _rescale_vectors(vectors)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosine_similarities(
    vectors: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    rows = _rescale_vectors(vectors)
    dot_products = np.empty(len(left))
    batch_size = _CELLS_PER_STEP // rows.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = np.einsum(
            "ij,ij->i", rows[left[batch]], rows[right[batch]]
        )
    norms = np.linalg.norm(rows, axis=1)
    return dot_products / (norms[left] * norms[right])
