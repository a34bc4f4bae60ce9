"""Test sequence packing against reference token IDs and a naive best-fit search."""

import json
import random
import zlib
from collections import Counter, defaultdict
from cProfile import Profile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from marmita.llm import queries
from marmita.llm.corpus import read_corpus_table
from marmita.llm.packing import assemble_sequences, best_fit_decreasing, pack
from marmita.llm.tokenizing import _block_encoder, narrowest_id_type, tokenize
from marmita.llm.word_merges import WordMerges
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, in_order
from tests.support import collect_sorted_tuples


def expected_token_ids(rows, filename: str = queries.WORD_TOKENIZER) -> list[tuple]:
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(filename))
    ids_per_doc = (
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    )
    return [
        (doc_id, np.array(ids, "<u4"))
        for (doc_id, _), ids in zip(rows, ids_per_doc, strict=True)
    ]


def word_tokenizer_definition() -> str:
    return Path(queries.tokenizer_file(queries.WORD_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def sequence_lengths(pieces, window: int) -> list[int]:
    """Return sequence lengths, asserting that each sequence is contiguous from offset 0 and fits the window."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= window
    return list(end_offsets.values())


def test_packs_sample_documents_losslessly_with_low_padding(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    rows = collect_sorted_tuples(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert sorted(piece[:5] for piece in pieces) == [
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
            len(ids),
        )
        for doc_id, ids in expected_token_ids(rows)
        for start in range(0, len(ids), 2048)
    ]
    assert np.mean(sequence_lengths(pieces, 2048)) > 0.99 * 2048


def test_packs_edge_cases_across_pools_regardless_of_input_order(spark):
    def pack_rows(rows):
        return pack(
            documents(spark, rows),
            queries.tokenizer_file(queries.WORD_TOKENIZER),
            500,
            pool_bytes=100_000,
        )

    pieces = pack_rows(EDGE_CASE_DOCUMENTS).collect()
    assert Counter(
        (piece.doc_id, piece.start, piece.ids) for piece in pieces
    ) == Counter(
        (doc_id, start, ids[start : start + 500].tobytes())
        for doc_id, ids in expected_token_ids(EDGE_CASE_DOCUMENTS)
        for start in range(0, len(ids), 500)
    )
    assert sequence_lengths(pieces, 500)
    assert set(pack_rows(EDGE_CASE_DOCUMENTS[::-1]).collect()) == set(pieces)


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    filename = "byte_bpe_50k.json"
    tokenized_df = tokenize(
        documents(spark, EDGE_CASE_DOCUMENTS),
        queries.tokenizer_file(filename),
        end_id=1,
    )
    assert collect_sorted_tuples(tokenized_df) == in_order(
        (doc_id, ids.tobytes())
        for doc_id, ids in expected_token_ids(EDGE_CASE_DOCUMENTS, filename)
    )


def test_cached_word_encoding_matches_full_text_encoding_for_mixed_unicode(spark):
    rng = random.Random(0)
    fragments = [
        *map(chr, range(0x20, 0x3D0)),
        *"     ..,,;:!?''aeiost" * 40,
        "<|endoftext|>",
        "\u3000",
        "'s",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=500))) for doc_id in range(100)]
    tokenized_df = tokenize(
        documents(spark, rows), queries.tokenizer_file(queries.WORD_TOKENIZER), end_id=1
    )
    assert collect_sorted_tuples(tokenized_df) == [
        (doc_id, ids.tobytes()) for doc_id, ids in expected_token_ids(rows)
    ]


@pytest.mark.parametrize(
    "characters", ["etaoinshrÉñç", "etaoin0123-/@.", "оеаинтсрΣλ", "的一是不了人，。🙂"]
)
def test_encodes_uncached_words_without_per_word_calls(characters):
    # Synthetic words, nearly all unique.
    rng = random.Random(0)
    words = [
        "".join(rng.choices(characters, k=rng.randint(6, 12))) for _ in range(100_000)
    ]
    encode = _block_encoder(word_tokenizer_definition())
    text = " ".join(words)
    with Profile() as profile:
        actual = encode(pa.array([text]))
    assert actual.to_pylist() == [
        ids[:-1].tobytes() for _, ids in expected_token_ids([(1, text)])
    ]
    assert sum(entry.callcount for entry in profile.getstats()) < len(words)


def test_vectorized_word_merges_match_reference_tokenizer():
    # Synthetic words mixing characters from all Unicode planes, plus runs above and below the long-piece threshold.
    characters = [
        chr(code)
        for code in (
            *range(0x3000),
            *range(0x3000, 0xD800, 37),
            *range(0xE000, 0x110000, 101),
        )
    ]
    words = [
        f"{character}a{character}{character}1{character}." for character in characters
    ]
    words += [
        f"{unit * count}!x"
        for unit in ("a", "ha", "é", "漢", "-", "7")
        for count in range(1, 120)
    ]
    tokenizer = Tokenizer.from_str(word_tokenizer_definition())
    merges = WordMerges.of(tokenizer)
    supported_words = pa.array(words).filter(merges.covers(pa.array(words)))
    assert len(supported_words) > 10_000
    expected = expected_token_ids(list(enumerate(supported_words.to_pylist())))
    assert merges.encode(supported_words, np.dtype("<u4")).to_pylist() == [
        ids[:-1].tobytes() for _, ids in expected
    ]
    assert not merges.covers(
        pa.array(["it's", "e\u0301", "\u1100\u1161", "a\u00a0b", "a<|endoftext|>"])
    ).any()


def test_uint16_ids_halve_storage_and_preserve_row_hash(spark):
    tokenizer_file = queries.tokenizer_file(queries.WORD_TOKENIZER)
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    uint16_df = tokenize(
        docs_df, tokenizer_file, 1, narrowest_id_type(tokenizer_file, 1), with_hash=True
    )
    uint32_df = tokenize(docs_df, tokenizer_file, 1).withColumn(
        "row_hash", xxhash64("doc_id", "ids")
    )
    assert collect_sorted_tuples(uint16_df) == in_order(
        (doc_id, np.frombuffer(ids, "<u4").astype("<u2").tobytes(), row_hash)
        for doc_id, ids, row_hash in collect_sorted_tuples(uint32_df)
    )


@pytest.mark.parametrize(
    ("word_id", "end_id"), [(65_535, 1), (65_536, 1), (65_535, 65_536)]
)
def test_preserves_ids_beyond_uint16_range(spark, tmp_path, word_id, end_id):
    definition = json.loads(word_tokenizer_definition())
    definition["model"]["vocab"]["the</w>"], definition["added_tokens"] = word_id, []
    (tokenizer_file := tmp_path / "tokenizer.json").write_text(json.dumps(definition))
    pieces_df = pack(documents(spark, [(1, "the")]), str(tokenizer_file), end_id=end_id)
    assert collect_sorted_tuples(pieces_df, "ids") == [
        (np.array([word_id, end_id], "<u4").tobytes(),)
    ]


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(1, "a b c d"), (2, "a b c"), (3, "a b"), (4, "c d")]
    pieces_df = pack(
        documents(spark, rows), queries.tokenizer_file(queries.WORD_TOKENIZER), window=6
    )
    doc1_ids, doc2_ids, doc3_ids, doc4_ids = (
        ids.tolist() for _, ids in expected_token_ids(rows)
    )
    sequences = collect_sorted_tuples(
        assemble_sequences(pieces_df, window=6, pad_id=9),
        "sequence_id",
        "offsets",
        "ids",
    )
    assert [
        (offsets, np.frombuffer(ids, "<u4").tolist()) for _, offsets, ids in sequences
    ] == [
        ([0], [*doc1_ids, 9]),
        ([0], doc2_ids),
        ([0, 3], doc3_ids + doc4_ids),
    ]


def test_handles_empty_input_and_rejects_zero_window(spark):
    tokenizer_file = queries.tokenizer_file(queries.WORD_TOKENIZER)
    assert pack(documents(spark, []), tokenizer_file).count() == 0
    with pytest.raises(ValueError):
        pack(documents(spark, []), tokenizer_file, window=0)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 20))
def test_best_fit_decreasing_matches_linear_search(lengths, window):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if (
            best_fit := min(
                (capacity for capacity in remaining_capacities if capacity >= length),
                default=window,
            )
        ) < window:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    sequence_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), window)
    assert sorted(window - np.bincount(sequence_ids, lengths)) == sorted(
        remaining_capacities
    )
