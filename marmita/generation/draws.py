"""Deterministic, hash-based random numbers.

``rand(seed)`` depends on how the rows are partitioned, and a retried task may see them in a different
order. Each value here is a hash of the seed, the purpose and the row key, so it is the same on any
cluster and can be recomputed for any row from its key alone.
"""

import hashlib
from dataclasses import dataclass, replace
from typing import Self


@dataclass(frozen=True)
class RandomDraws:
    """A random stream with one number per ``key`` value. The key and the results are SQL expressions."""

    seed: int
    purpose: str
    key: str

    def __getitem__(self, substream: str | int) -> Self:
        """Derive an independent random stream by appending ``substream`` to the purpose."""
        return replace(self, purpose=f"{self.purpose}/{substream}")

    def bits(self) -> str:
        """Return SQL for 64 random bits. The hash is one-to-one on BIGINT keys, so distinct keys never collide."""
        digest = hashlib.blake2b(
            f"{self.seed}:{self.purpose}".encode(), digest_size=8
        ).digest()
        return f"xxhash64({int.from_bytes(digest, signed=True)}L, {self.key})"

    def below(self, upper_bound: int | str) -> str:
        """Return SQL for a uniformly distributed BIGINT in ``[0, upper_bound)``."""
        return f"pmod({self.bits()}, {upper_bound})"
