"""Pack tokenized documents into training sequences using best-fit decreasing.

Only documents longer than the context window are split, into full windows plus a remainder (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024). The pieces are then assigned, longest first, to the
fullest sequence with enough capacity. The algorithm is sequential, so documents are hash-partitioned into
pools of several thousand sequences, which are packed in parallel. Compared with a single global pass, this
wastes about one extra sequence per pool.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    when,
)

from marmita.llm.arrays import pack_records, ragged_range, unpack_records
from marmita.llm.corpus import total_bytes
from marmita.llm.tokenizing import ID_BYTES, ID_TYPE, narrowest_id_type, tokenize

WINDOW = 2048
END_ID = 1
POOL_BYTES = 12 << 20

_POOL_BITS = 32
_PIECES_SCHEMA = "doc_id LONG, start LONG, length LONG, doc_tokens LONG, sequence_id LONG, offset LONG, ids BINARY"


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW,
    end_id: int = END_ID,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack the documents, returning one row per document piece.

    Each row has the piece's ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens, its ``length``
    and token ``ids``, and its ``offset`` in sequence ``sequence_id``. Every token belongs to exactly one piece,
    and sequences are filled contiguously from offset 0. A null or empty text yields a piece containing only
    ``end_id``. Ties in length are broken by id, so the result does not depend on input order or partitioning.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token")
    num_pools = max(1, math.ceil(total_bytes(documents) / pool_bytes))
    id_type = narrowest_id_type(tokenizer_file, end_id)
    tokens_df = tokenize(documents, tokenizer_file, end_id, id_type, with_hash=True)
    pooled_df = tokens_df.select(
        "doc_id", "ids", pmod("row_hash", lit(num_pools)).alias("pool")
    )
    return pooled_df.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, window, id_type), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces from :func:`pack` into rows of ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    Each sequence is padded to ``window`` tokens, unless its length is a power of two and it can be batched as is.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = substring(
        lit(pad_id.to_bytes(ID_BYTES, "little") * window), 1, pad_length * ID_BYTES
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(token_ids, padding).alias("ids"),
    )


class OpenSequences:
    """Segment tree of sequences indexed by remaining capacity. Each node stores the maximum capacity in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, sequence_id: int, capacity: int) -> None:
        self._by_room[capacity].append(sequence_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` tokens and return its id and capacity, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        capacity = node - self._leaves
        sequence_id = self._by_room[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._greatest[node] = capacity if self._by_room[capacity] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence id and offset. Lengths must be between 1 and ``window``."""
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    open_sequences = OpenSequences(window)
    num_sequences = 0
    for piece_index in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece_index])
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids[piece_index], offsets[piece_index] = sequence_id, window - capacity
        if capacity > length:
            open_sequences.add(sequence_id, capacity - length)
    return sequence_ids, offsets


def _pack_pool(pool: pa.Table, window: int, id_type: np.dtype) -> pa.Table:
    pool = pool.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    token_ids, doc_tokens = unpack_records(pool["ids"], id_type)
    piece_counts = -(-doc_tokens // window)
    row_indices = np.repeat(np.arange(len(pool)), piece_counts)
    starts = ragged_range(np.zeros_like(piece_counts), piece_counts) * window
    lengths = np.minimum(doc_tokens[row_indices] - starts, window)
    sequence_ids, offsets = best_fit_decreasing(lengths, window)
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[row_indices],
            "sequence_id": (pool["pool"][0].as_py() << _POOL_BITS) + sequence_ids,
            "offset": offsets,
            "ids": pack_records(token_ids.astype(ID_TYPE, copy=False), lengths),
        }
    )
