"""8-bit MinHash signatures and the index keys used to find all signatures within a given Hamming distance.

The distance between two signatures is the number of hashes in which they differ (Li and König, "b-Bit Minwise
Hashing", 2010). When split into ``chunks`` chunks, two signatures at a distance below
``chunks * (chunk_errors + 1)`` must have a chunk with at most ``chunk_errors`` mismatches (Norouzi et al.,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each chunk produces one key per combination of
positions allowed to mismatch, so such a pair always shares a key.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, count
from typing import Self

import numpy as np

from marmita.llm.hashing import mix_hash

_SYMBOLS = 256
_MAX_CHUNK_LENGTH = 8
# Ratio of the allowed to the expected mismatch rate. Lower values need more chunks; higher values shorten them.
_HEADROOM = 1.6
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class SignatureScheme:
    chunks: int
    chunk_length: int
    chunk_errors: int = 1

    @classmethod
    def for_similarity(cls, similarity: float, max_miss_rate: float) -> Self:
        """Return the shortest scheme with a false negative rate of at most ``max_miss_rate`` at this Jaccard similarity."""
        if not 0.5 <= similarity <= 1 or not 0 < max_miss_rate < 1:
            raise ValueError(
                "The similarity must be from 0.5 to 1, and the miss rate between 0 and 1"
            )
        chunk_length = int(2 / max(_HEADROOM * (1 - similarity), 2 / _MAX_CHUNK_LENGTH))
        schemes = (cls(num_chunks, chunk_length) for num_chunks in count(1))
        return next(
            scheme
            for scheme in schemes
            if scheme.miss_rate(similarity) <= max_miss_rate
        )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity have a signature distance above ``max_distance``."""
        mismatch_prob = (1 - similarity) * (1 - 1 / _SYMBOLS)
        return sum(
            math.comb(self.length, distance)
            * mismatch_prob**distance
            * (1 - mismatch_prob) ** (self.length - distance)
            for distance in range(self.max_distance + 1, self.length + 1)
        )

    def sign(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature of a set of 64-bit hashes, reducing each permutation's minimum to one byte."""
        multipliers, increments = self._permutations
        values = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(self.length, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = multipliers * values[start : start + _SHINGLES_PER_BATCH]
            permuted += increments
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return mix_hash(min_hashes).astype(np.uint8).tobytes()

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a matrix with one row of index keys for each row of ``signatures``."""
        chunks = np.zeros((len(signatures), self.chunks, _MAX_CHUNK_LENGTH), np.uint8)
        chunks[:, :, : self.chunk_length] = signatures.reshape(
            -1, self.chunks, self.chunk_length
        )
        masked = (chunks.view("<u8") & self._error_masks).reshape(
            len(signatures), self.keys_per_signature
        )
        return (masked + mix_hash(np.arange(self.keys_per_signature))).view(np.int64)

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * math.comb(self.chunk_length, self.chunk_errors)

    @cached_property
    def _error_masks(self) -> np.ndarray:
        masked_positions = combinations(range(self.chunk_length), self.chunk_errors)
        return ~np.array(
            [
                sum(0xFF << 8 * position for position in positions)
                for positions in masked_positions
            ],
            np.uint64,
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        random_bits = mix_hash(np.arange(self.length))[:, None]
        return random_bits.astype(np.uint32) | 1, (random_bits >> 32).astype(np.uint32)
