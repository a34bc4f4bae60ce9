"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A chunk ends wherever the rolling hash of the last seven bytes is divisible by the block size, and each
chunk hashes to one character. Boundaries are content-defined, so an edit changes only the characters of
the affected chunks. The format is ``block size:signature:signature at twice the size``, so texts that
differ in length by up to a factor of two still share a block size. Forensic fuzzy-hashing tools use the
same approach with different hash functions, so their fingerprints are not compatible with these.
"""

import re
import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from marmita.functions.columns import ColumnOrName
from marmita.llm.corpus import text_bytes
from marmita.llm.hashing import byte_window_hashes

SIGNATURE_LENGTH = 64
# Signatures with no common substring this long are unrelated, even if many characters match by chance.
MIN_COMMON_SUBSTRING_LENGTH = 4

_ROLLING_WINDOW_BYTES = 7
_MIN_BLOCK_SIZE = 3
_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_FINGERPRINT_PATTERN = re.compile(
    r"([1-9][0-9]{0,18}):([A-Za-z0-9+/]*):([A-Za-z0-9+/]*)"
)


def fingerprint(text: ColumnOrName) -> Column:
    """Compute a fingerprint of the full text, up to about 110 characters long. Null or empty text yields ``3::``."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((_fingerprint(value.as_py()) for value in texts), pa.string())

    return arrow_udf(compute_fingerprints, "string")(text_bytes(text))


def fingerprint_similarity(one: ColumnOrName, other: ColumnOrName) -> Column:
    """Compute the similarity of two fingerprints as 1 minus their normalised insertion/deletion distance.

    Returns 1 for identical fingerprints, 0 if they share no block size or no sufficiently long substring,
    and null if either is null or malformed.
    """

    def compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_fingerprint_similarity, left.to_pylist(), right.to_pylist()),
            pa.float64(),
        )

    return arrow_udf(compute_similarities, "double")(one, other)


def _fingerprint(text: bytes) -> str:
    rolling_hashes = (
        byte_window_hashes(np.frombuffer(text, np.uint8), _ROLLING_WINDOW_BYTES) >> 32
    ).astype(np.uint32)

    def find_boundaries(size: int) -> np.ndarray:
        return (
            np.flatnonzero(rolling_hashes // size * size == rolling_hashes)
            + _ROLLING_WINDOW_BYTES
        )

    block_size = _MIN_BLOCK_SIZE
    while block_size * SIGNATURE_LENGTH < len(text):
        block_size *= 2
    while (
        len(fine := find_boundaries(block_size)) < SIGNATURE_LENGTH // 4
        and block_size > _MIN_BLOCK_SIZE
    ):
        block_size //= 2
    coarse = find_boundaries(2 * block_size)
    return f"{block_size}:{_signature(text, fine, SIGNATURE_LENGTH)}:{_signature(text, coarse, SIGNATURE_LENGTH // 2)}"


def _signature(text: bytes, boundaries: np.ndarray, max_length: int) -> str:
    """Hash up to ``max_length`` chunks to one character each. The last chunk extends to the end of the text."""
    chunks = pairwise([0, *boundaries[: max_length - 1].tolist(), len(text)])
    return "".join(
        _ALPHABET[zlib.crc32(text[start:end]) % len(_ALPHABET)]
        for start, end in chunks
        if start < end
    )


def _fingerprint_similarity(one: str | None, other: str | None) -> float | None:
    left = _parse_fingerprint(one)
    right = _parse_fingerprint(other)
    if not left or not right:
        return None
    if one == other:
        return 1.0
    return max(
        (
            _signature_similarity(left[size], right[size])
            for size in left.keys() & right.keys()
        ),
        default=0.0,
    )


def _parse_fingerprint(value: str | None) -> dict[int, str]:
    match = _FINGERPRINT_PATTERN.fullmatch(value or "")
    return {int(match[1]): match[2], 2 * int(match[1]): match[3]} if match else {}


def _signature_similarity(one: str, other: str) -> float:
    if not any(
        one[start : start + MIN_COMMON_SUBSTRING_LENGTH] in other
        for start in range(len(one) - MIN_COMMON_SUBSTRING_LENGTH + 1)
    ):
        return 0.0
    return 1 - edit_distance(one, other) / (len(one) + len(other))


def edit_distance(one: str, other: str) -> int:
    """Compute the insertion/deletion distance with a bit-parallel longest common subsequence algorithm."""
    char_masks: dict[str, int] = {}
    for i, char in enumerate(one):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    unmatched = full_mask = (1 << len(one)) - 1
    for char in other:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(other) - len(one) + 2 * unmatched.bit_count()
