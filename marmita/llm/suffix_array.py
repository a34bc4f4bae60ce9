"""Build the suffix array of a block of bytes using two-stage induced sorting.

Only S-type suffixes (those smaller than their successors) are sorted directly. The order of the remaining
L-type suffixes is induced in one scan of the buckets (Itoh and Tanaka, 1999; Ko and Aluru, 2003). Finding
duplicates of a given length only requires sorting suffixes to that depth, and induction preserves that order.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marmita.llm.arrays import (
    changes,
    lengths_to_offsets,
    ragged_range,
    runs,
    stable_argsort,
)

_COMPARISON_BATCH_SIZE = 1 << 13


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes (zero-padded)."""
    starts, lengths = runs(changes(data))
    # Within a run of equal bytes, the byte after the run determines whether a suffix is S-type.
    is_s_type_run = np.append(data[starts[:-1]] < data[starts[1:]], False)[
        : len(starts)
    ]
    s_suffixes = _sort_directly(
        data, np.flatnonzero(np.repeat(is_s_type_run, lengths)), depth
    )
    s_bucket_offsets = lengths_to_offsets(np.bincount(data[s_suffixes], minlength=256))
    offsets_in_run = np.arange(len(data)) - np.repeat(starts, lengths)

    induced = [[np.empty(0, np.int64)] for _ in range(256)]
    if len(data):
        induced[data[-1]].append(np.array([len(data) - 1]))
    buckets = [np.empty(0, np.int64)]
    for byte in np.flatnonzero(np.bincount(data, minlength=256)):
        l_suffixes = _induce_within_bucket(
            np.concatenate(induced[byte]), offsets_in_run
        )
        buckets.append(
            np.concatenate(
                [
                    l_suffixes,
                    s_suffixes[s_bucket_offsets[byte] : s_bucket_offsets[byte + 1]],
                ]
            )
        )
        predecessors = buckets[-1][buckets[-1] > 0] - 1
        predecessors = predecessors[data[predecessors] > byte]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for start, length in zip(*runs(changes(data[predecessors])), strict=True):
            induced[data[predecessors[start]]].append(
                predecessors[start : start + length]
            )
    return np.concatenate(buckets)


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix with the previous one, capped at ``depth``."""
    prefixes = _prefixes(data, depth + 1)
    lcp = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _COMPARISON_BATCH_SIZE):
        batch = prefixes[suffixes[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        is_mismatch = batch[1:] != batch[:-1]
        is_mismatch[:, depth] = True
        lcp[start : start + _COMPARISON_BATCH_SIZE] = is_mismatch.argmax(axis=1)
    lcp[1:] = np.minimum(lcp[1:], len(data) - np.maximum(suffixes[1:], suffixes[:-1]))
    return lcp


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, presorting on eight bytes to reduce merge sort comparisons."""
    prefix_keys = _prefixes(data, 8)[suffixes].view(">u8").ravel().astype(np.uint64)
    suffixes = suffixes[stable_argsort(prefix_keys)]
    return suffixes[
        np.argsort(
            _prefixes(data, depth)[suffixes].view(f"S{depth}").ravel(), kind="stable"
        )
    ]


def _induce_within_bucket(
    suffixes: np.ndarray, offsets_in_run: np.ndarray
) -> np.ndarray:
    """Append the suffixes induced in the same bucket: those starting one byte earlier in their run, then two, and so on."""
    counts = offsets_in_run[suffixes]
    steps = ragged_range(np.ones_like(counts), counts)
    return np.concatenate(
        [
            suffixes,
            (np.repeat(suffixes, counts) - steps)[np.argsort(steps, kind="stable")],
        ]
    )


def _prefixes(data: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, width)), width)
