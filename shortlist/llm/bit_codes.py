"""Binary quantization and distance estimation for nearest neighbour search.

Each vector is centred, normalized and randomly rotated, and only its sign bits are kept. The inner
product of those signs with a query's direction, divided by their inner product with the vector's
own direction, is an unbiased estimate of the cosine between the two with a known error. See
Gao and Long, "RaBitQ" (SIGMOD 2024).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa

_CELLS_PER_BATCH = 1 << 18
_CANDIDATES_PER_NEIGHBOUR = 5
# Allows for float32 rounding in the estimates when the error bound itself is zero.
_ROUNDING_TOLERANCE = 1e-5
_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Codes:
    """Packed sign bits with two correction factors.

    ``radius`` is the distance from the centre, and ``alignment`` is the cosine between the sign
    vector and the unquantized direction.
    """

    LAYOUT: ClassVar[str] = "bits binary, radius double, alignment float"

    bits: np.ndarray
    radius: np.ndarray
    alignment: np.ndarray

    def to_columns(self) -> dict[str, pa.Array]:
        return {
            "bits": pa.array(map(bytes, self.bits), pa.binary()),
            "radius": pa.array(self.radius),
            "alignment": pa.array(self.alignment, pa.float32()),
        }

    @classmethod
    def from_columns(cls, batch: pa.RecordBatch) -> "Codes":
        bits = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.uint8).reshape(
            len(batch), -1
        )
        return cls(bits, batch["radius"].to_numpy(), batch["alignment"].to_numpy())


@dataclass(frozen=True)
class Quantizer:
    """The centre and rotation matrix shared by an index and its queries."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: Sequence[float], seed: int) -> "Quantizer":
        """Create a quantizer whose rotation is a uniformly sampled orthogonal matrix."""
        gaussian = np.random.default_rng(seed).standard_normal(
            (len(centre), len(centre))
        )
        orthogonal, triangular = np.linalg.qr(gaussian)
        return cls(
            np.array(centre),
            (orthogonal * np.sign(np.diag(triangular))).astype(np.float32),
        )

    @property
    def dimensions(self) -> int:
        return len(self.centre)

    def polar(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's distance from the centre and its rotated unit direction."""
        residuals = vectors - self.centre
        radius = np.linalg.norm(residuals, axis=1)
        directions = residuals / np.where(radius > 0, radius, 1)[:, None]
        return radius, directions.astype(np.float32) @ self.rotation

    def encode(self, vectors: np.ndarray) -> Codes:
        radius, directions = self.polar(vectors)
        alignment = np.abs(directions).sum(axis=1) / self.dimensions**0.5
        # A vector at the centre has no direction, but its zero radius cancels the cosine term.
        alignment = np.where(alignment > 0, np.minimum(alignment, 1), 1)
        return Codes(np.packbits(directions > 0, axis=1), radius, alignment)

    def estimator(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Return the cosine estimator matrix for rotated directions, and its standard errors."""
        signs = (
            np.unpackbits(codes.bits, axis=1, count=self.dimensions) * np.float32(2) - 1
        )
        variance = (codes.alignment**-2 - 1) / max(self.dimensions - 1, 1)
        return signs.T / (codes.alignment * self.dimensions**0.5), np.sqrt(variance)


class TopKAccumulator:
    """Tracks the ``k`` nearest neighbours of each query in a block, within one task."""

    def __init__(
        self,
        quantizer: Quantizer,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        confidence: float,
    ) -> None:
        self._quantizer = quantizer
        self._k = k
        self._confidence = confidence
        self._query_ids, self._queries = ids, vectors
        self._radius, self._directions = quantizer.polar(vectors)
        self._ids = np.full((len(ids), k), _SENTINEL_ID)
        self._distances = np.full((len(ids), k), np.inf)
        self.reranked = 0

    def visit(self, ids: np.ndarray, codes: Codes, vectors: np.ndarray) -> None:
        """Prune ``vectors`` by estimated distance lower bound and rerank the rest exactly.

        The best candidates go first, because their distances tighten the pruning threshold.
        """
        estimator, standard_error = self._quantizer.estimator(codes)
        margin = self._confidence * standard_error + _ROUNDING_TOLERANCE
        tile_size = max(1, _CELLS_PER_BATCH // len(ids))
        num_candidates = min(_CANDIDATES_PER_NEIGHBOUR * self._k, len(ids))
        for start in range(0, len(self._queries), tile_size):
            tile = slice(start, start + tile_size)
            radius = self._radius[tile, None]
            cosine = self._directions[tile] @ estimator + margin
            min_sq_dist = (
                radius**2 + codes.radius**2 - 2 * radius * codes.radius * cosine
            )
            not_self = self._query_ids[tile, None] != ids
            is_top_candidate = np.zeros_like(not_self)
            top_idx = np.argpartition(min_sq_dist, num_candidates - 1, axis=1)[
                :, :num_candidates
            ]
            np.put_along_axis(is_top_candidate, top_idx, True, axis=1)
            for eligible in (not_self & is_top_candidate, not_self & ~is_top_candidate):
                threshold = self._distances[tile, -1:] ** 2 * (1 + _ROUNDING_TOLERANCE)
                query_idx, row_idx = np.nonzero(eligible & (min_sq_dist <= threshold))
                self._rerank(start + query_idx, row_idx, ids, vectors)

    def found(self) -> list[np.ndarray]:
        """Return the query ids, vector ids and distances of the current nearest neighbours."""
        filled = np.isfinite(self._distances)
        return [
            self._query_ids[filled.nonzero()[0]],
            self._ids[filled],
            self._distances[filled],
        ]

    def _rerank(
        self,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        self.reranked += len(row_idx)
        step = max(1, _CELLS_PER_BATCH // vectors.shape[1])
        for start in range(0, len(row_idx), step):
            query_batch = query_idx[start : start + step]
            row_batch = row_idx[start : start + step]
            distances = np.linalg.norm(
                self._queries[query_batch] - vectors[row_batch], axis=1
            )
            qualifies = distances <= self._distances[query_batch, -1]
            self._merge(
                query_batch[qualifies], ids[row_batch[qualifies]], distances[qualifies]
            )

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        changed = np.unique(query_idx)
        query_idx = np.r_[query_idx, changed.repeat(self._k)]
        ids = np.r_[ids, self._ids[changed].ravel()]
        distances = np.r_[distances, self._distances[changed].ravel()]
        order = np.lexsort((ids, distances, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], changed)[:, None] + np.arange(self._k)
        ]
        self._ids[changed], self._distances[changed] = ids[top_k], distances[top_k]
