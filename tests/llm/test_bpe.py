"""Test byte-pair encoding against tiktoken, and verify decoding with round trips."""

import random
from hashlib import sha256

import pytest
import tiktoken

from marmita.llm import queries
from marmita.llm.bpe import PieceEncoder, Vocabulary, decode, encode
from marmita.llm.corpus import read_corpus_table
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, in_order
from tests.support import table, collect_sorted_tuples


def load_vocabulary_and_oracle(
    filename: str = queries.BYTE_RANKS,
) -> tuple[Vocabulary, tiktoken.Encoding]:
    vocabulary = Vocabulary.from_rank_file(queries.tokenizer_file(filename))
    return vocabulary, build_oracle(vocabulary)


def build_oracle(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_sample_documents_match_tiktoken(spark, data_dir):
    _, oracle = load_vocabulary_and_oracle()
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = oracle.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(queries.token_round_trip(spark, data_dir)) == expected


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_cases_and_long_pieces_round_trip(spark, name):
    vocabulary, oracle = load_vocabulary_and_oracle(name)
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "<|endoftext|> they'll  \n"),
        (21, "".join(rng.choices("etaoin", k=20_000)) + "=" * 999 + " " * 500),
        (22, "".join(map(chr, rng.choices(range(0x800), k=3000)))),
    ]
    encoded_df = encode(documents(spark, rows), vocabulary)
    assert collect_sorted_tuples(encoded_df) == in_order(
        (doc_id, oracle.encode_ordinary(text or "")) for doc_id, text in rows
    )
    assert collect_sorted_tuples(decode(encoded_df, vocabulary)) == in_order(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_ranks_with_unreachable_tokens_match_tiktoken(seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    encoder = PieceEncoder(ranks)
    oracle = build_oracle(Vocabulary(ranks, ".+"))
    for _ in range(200):
        piece = "".join(rng.choices("abc", k=rng.randrange(30)))
        assert encoder.encode(piece.encode()) == oracle.encode_ordinary(piece)


def test_decode_returns_null_only_for_rows_with_invalid_ids(spark):
    vocabulary, _ = load_vocabulary_and_oracle()
    encoded_df = table(
        spark,
        "doc_id LONG, ids ARRAY<INT>",
        enumerate([[64, 65], [64, 10**6], [-1], [None], None, []]),
    )
    assert collect_sorted_tuples(decode(encoded_df, vocabulary)) == list(
        enumerate([b"ab", None, None, None, b"", b""])
    )


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert encode(documents(spark, []), load_vocabulary_and_oracle()[0]).count() == 0
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})
