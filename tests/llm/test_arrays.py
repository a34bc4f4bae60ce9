"""Test the executor-side array helpers against naive reference implementations."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marmita.llm.arrays import (
    distinct_keys,
    narrow_to_bytes,
    pack_records,
    slice_by_size,
    stable_argsort,
    unpack_records,
    widen_from_bytes,
)
from marmita.llm.hash_arrays import Shard
from marmita.llm.hashing import byte_window_hashes, mix_hash, word_hashes, split_words
from marmita.llm.suffix_array import common_prefix_lengths, sort_suffixes
from marmita.llm.workers import BoundedCache

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"aaaaaaa", b"ab"]), max_size=40
).map(b"".join)
wordy_bytes = st.lists(
    st.sampled_from([b" ", b"\r", b"\0", b"a", b"A", b"\xc1", b"x" * 7, b"x" * 16])
).map(b"".join)
keys_with_ties = st.lists(
    st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1)), max_size=60
)


@hypothesis_settings
@given(st.one_of(repetitive_bytes, st.binary()), st.integers(1, 20))
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = sort_suffixes(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffixes) == list(range(len(text)))
    assert padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert common_prefix_lengths(data, suffixes, depth).tolist() == expected_lcp


@hypothesis_settings
@given(repetitive_bytes, st.integers(1, 30))
def test_window_hashes_match_iff_windows_are_equal(text, width):
    hashes = byte_window_hashes(np.frombuffer(text, np.uint8), width).tolist()
    windows = [text[start : start + width] for start in range(len(text) - width + 1)]
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


@hypothesis_settings
@given(st.lists(wordy_bytes))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, word_counts = word_hashes(texts)
    words = [word for text in texts for word in split_words(text)]
    assert word_counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(hashes.tolist(), words, strict=True)))
        == len(set(hashes.tolist()))
        == len(set(words))
    )


@hypothesis_settings
@given(keys_with_ties)
def test_stable_argsort_and_distinct_keys_match_reference(values):
    keys = np.array(values, np.uint64)
    unique_keys, inverse = distinct_keys(keys)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    assert (unique_keys.tolist(), unique_keys[inverse].tolist()) == (
        sorted(set(values)),
        values,
    )


@hypothesis_settings
@given(keys_with_ties.filter(bool), keys_with_ties.filter(bool))
def test_exact_shard_lookup_matches_only_stored_keys(stored_keys, lookup_keys):
    keys = sorted(set(stored_keys))
    shard = Shard.of(
        np.array(keys, np.uint64), np.ones((len(keys), 1), np.int64), exact=True
    )
    indices = shard.places_of(np.array(stored_keys + lookup_keys, np.uint64))
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in stored_keys + lookup_keys
    ]


def test_compact_shard_preserves_common_and_rare_counts_within_size_budget():
    keys = np.sort(mix_hash(np.arange(50_000)))
    missing_keys = mix_hash(np.arange(50_000, 200_000))
    counts = np.random.default_rng(0).zipf(2, (len(keys), 2))
    shard = Shard.of(keys, counts, exact=False)
    assert len(shard.uncommon) > 0
    assert (shard.counts_at(shard.places_of(keys)) == counts).all()
    assert (shard.places_of(missing_keys) == -1).all()
    assert sum(array.nbytes for array in shard) < 7 * len(keys)


def test_record_packing_and_narrowing_round_trip():
    values = np.array([[0, 1], [2**24 - 1, 77], [5, 2**16]])
    data, sizes = unpack_records(
        pack_records(narrow_to_bytes(values, 3).ravel(), [6, 0, 12])[1:]
    )
    assert (widen_from_bytes(data.reshape(-1, 6), 3).tolist(), sizes.tolist()) == (
        values[1:].tolist(),
        [0, 12],
    )


def test_slice_by_size_isolates_oversized_items():
    assert list(slice_by_size(np.array([2, 2, 9, 0, 1, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_bounded_cache_returns_correct_values_within_size_limit():
    squares = BoundedCache(lambda x: x**2, limit=10)
    assert [squares[x] for x in range(100)] == [x**2 for x in range(100)]
    assert 0 in squares and len(squares) <= 10
