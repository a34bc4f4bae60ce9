"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

Repeatedly merging the lowest-ranked pair takes quadratic time on a long piece. However, a token sequence is
the BPE encoding if and only if each adjacent pair is the BPE encoding of its own bytes (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore takes the longest match at each
position, found by an Aho-Corasick automaton, and backtracks to shorter tokens when a pair is invalid.
The automaton operates on strings, so bytes are decoded as Latin-1.
"""

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from marmita.llm.arrays import (
    lengths_to_offsets,
    pack_records,
    split_text_batches,
    unpack_records,
)
from marmita.llm.corpus import repartition_if_small, to_valid_utf8
from marmita.llm.workers import BoundedCache, WorkerLocal

# Pre-tokenize into contractions, words, numbers, symbols and whitespace. Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 1 << 20
_PIECE_CACHE_SIZE = 500_000
_PAIR_CACHE_SIZE = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks and the pre-tokenization pattern. A rank is both the token id and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each text, without special tokens and without a shuffle.

    Null or empty text yields an empty array. With ``round_trip``, the same tasks also decode the ids into a
    binary ``decoded`` column, so a corpus can be verified in one pass.
    """
    spark = documents.sparkSession
    encoder = WorkerLocal(
        spark, _text_encoder, dict(vocabulary.ranks), vocabulary.pattern
    )
    tokens = WorkerLocal(spark, _tokens_by_id, dict(vocabulary.ranks))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BLOCK_BYTES):
            ids, counts = unpack_records(
                pa.array(map(encoder.get(), batch["text"].to_pylist()), pa.binary()),
                np.int32,
            )
            columns = {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(lengths_to_offsets(counts), ids),
            }
            if round_trip:
                columns["decoded"] = _decode_ids(columns["ids"], tokens.get())
            yield pa.record_batch(columns)

    texts = repartition_if_small(
        documents.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id LONG, ids ARRAY<INT>" + (", decoded BINARY" if round_trip else ""),
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ``ids``, returning ``doc_id`` and a binary ``decoded`` column.

    The output is binary because a token sequence may end mid-character. Null ``ids`` decode to empty
    bytes; an array containing a null or out-of-vocabulary id decodes to null.
    """
    tokens = WorkerLocal(encoded_df.sparkSession, _tokens_by_id, dict(vocabulary.ranks))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _decode_ids(batch["ids"], tokens.get()),
                }
            )

    ids = coalesce("ids", F.array()).cast("array<int>").alias("ids")
    return encoded_df.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id LONG, decoded BINARY"
    )


class PieceEncoder:
    """Encodes one pre-tokenized piece at a time using longest-match search with backtracking."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_prefix(token[:-1]) for token in self._ranks
        }
        self._fits = BoundedCache(
            partial(_is_valid_token_pair, self._ranks), _PAIR_CACHE_SIZE
        )

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids produced by merging in rank order. A piece already in the vocabulary is not split."""
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        # Matches are ordered by end position, so the last one for each start position is the longest.
        longest_matches = {
            end + 1 - len(token): token for end, token in self._automaton.iter(text)
        }
        # Only one valid token sequence reaches each position, so a failed position never needs to be retried.
        stack, failed_positions, pos, token = [""], set(), 0, longest_matches.get(0)
        while pos < len(text):
            if not token:
                failed_positions.add(pos)
                pos -= len(stack[-1])
                token = self._shorter[stack.pop()]
            elif (
                pos + len(token) not in failed_positions
                and self._fits[stack[-1], token]
            ):
                stack.append(token)
                pos += len(token)
                token = longest_matches.get(pos)
            else:
                token = self._shorter[token]
        return [self._ranks[token] for token in stack[1:]]

    def _longest_prefix(self, text: str) -> str:
        while text and text not in self._ranks:
            text = text[:-1]
        return text


def _is_valid_token_pair(ranks: Mapping[str, int], pair: tuple[str, str]) -> bool:
    """Check whether applying BPE to two concatenated tokens reproduces the pair. The first may be empty."""
    parts = list("".join(pair))
    while merges := [
        (ranks[token], i)
        for i, token in enumerate(map(str.__add__, parts, parts[1:]))
        if token in ranks
    ]:
        _, i = min(merges)
        parts[i] += parts.pop(i + 1)
    return parts == [token for token in pair if token]


def _text_encoder(ranks: Mapping[bytes, int], pattern: str) -> Callable[[str], bytes]:
    """Build a function that encodes text as packed 32-bit token ids."""
    encoder = PieceEncoder(ranks)
    pretokenize = regex.compile(pattern).findall
    piece_cache = BoundedCache(
        lambda piece: array("i", encoder.encode(piece.encode())).tobytes(),
        _PIECE_CACHE_SIZE,
    )
    return lambda text: b"".join(map(piece_cache.__getitem__, pretokenize(text)))


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    data, lengths = unpack_records(
        tokens.take(pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens))))
    )
    texts = pack_records(data, np.diff(lengths_to_offsets(lengths)[offsets]))
    has_unknown_id = np.diff(np.searchsorted(np.flatnonzero(lengths == 0), offsets)) > 0
    return texts.take(pa.array(np.arange(len(texts)), mask=has_unknown_id))
