"""Tokenize documents using a Hugging Face ``tokenizers`` file."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from marmita.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    split_text_batches,
    unpack_records,
)
from marmita.llm.corpus import repartition_if_small, to_valid_utf8
from marmita.llm.word_merges import WordMerges
from marmita.llm.workers import WorkerLocal

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_SHORT_ID_TYPE = np.dtype("<u2")
_HASH_SEED = 42
_BLOCK_BYTES = 6 << 20
_MERGE_BATCH_BYTES = 256 << 10
_CACHE_BYTES = 32 << 20
_LATIN_LETTERS = [
    letter
    for letter in map(chr, range(0x250))
    if letter.isalpha() and letter.lower().isalpha()
]
_TRAILING_PUNCTUATION = ".,;:!?"
# Sample text used to check that the fast paths below match the tokenizer's output.
_PROBE_TEXT = " ".join(
    [
        " One  word,\ttwo's\n\n3 4\r\n\x0b\x0c. e ́b",
        "".join(_LATIN_LETTERS) + _TRAILING_PUNCTUATION,
        *(
            letter + punctuation
            for letter in _LATIN_LETTERS
            for punctuation in _TRAILING_PUNCTUATION
        ),
    ]
)


def tokenize(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_type: np.dtype = ID_TYPE,
    with_hash: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document, appending ``end_id`` but no other special tokens.

    IDs are packed into one binary value, by default as little-endian uint32, so training code can memory-map them
    directly. Use :func:`narrowest_id_type` to reduce shuffle size. Null or empty text yields only ``end_id``.
    ``with_hash`` adds a ``row_hash`` of both columns that is independent of ``id_type``.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = WorkerLocal(documents.sparkSession, _block_encoder, definition, id_type)
    end_bytes = np.array([end_id], id_type).tobytes()

    def tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, _BLOCK_BYTES):
            ids = pc.binary_join_element_wise(
                encoder.get()(block["text"]), end_bytes, b""
            )
            hashes = (
                {"row_hash": _row_hashes(block["doc_id"], ids, id_type)}
                if with_hash
                else {}
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids, **hashes})
        pa.default_memory_pool().release_unused()

    texts = repartition_if_small(
        documents.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    )
    return texts.mapInArrow(
        tokenize_blocks,
        "doc_id LONG, ids BINARY" + (", row_hash LONG" if with_hash else ""),
    )


def narrowest_id_type(tokenizer_file: str, end_id: int) -> np.dtype:
    """Return uint16 if it can hold ``end_id`` and every vocabulary ID, otherwise uint32."""
    max_id = max(
        [end_id, *Tokenizer.from_file(str(tokenizer_file)).get_vocab().values()]
    )
    return _SHORT_ID_TYPE if max_id <= np.iinfo(_SHORT_ID_TYPE).max else ID_TYPE


class _CachedWordEncoder:
    """Encode texts word by word, using a size-bounded cache backed by two Arrow arrays.

    When the cache is full, the newest half is evicted because frequent words tend to be seen first.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        if self._known.nbytes > _CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        input_indices = pc.index_in(self._known["word"], unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        uncached_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_words)
        )
        new_entries = pa.record_batch(
            {"word": uncached_words, "ids": self._encode_words(uncached_words)}
        )
        self._known = pa.concat_batches([self._known, new_entries])
        return self._known["ids"].take(cache_indices)


def _block_encoder(
    definition: str, id_type: np.dtype = ID_TYPE
) -> Callable[[pa.Array], pa.Array]:
    """Return the fastest encoder that matches the tokenizer's output.

    If the tokenizer discards whitespace, texts can be encoded word by word.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    reference_encoder = partial(_encode_individually, tokenizer, id_type)
    merges = WordMerges.of(tokenizer)
    vectorized_encoders = (
        [partial(_encode_vectorized, tokenizer, merges, id_type)] if merges else []
    )
    probe = pa.array(
        [
            _PROBE_TEXT,
            *(f"a{token}" for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    for encode_words in (*vectorized_encoders, reference_encoder):
        if (cached_encoder := _CachedWordEncoder(encode_words))(
            probe
        ) == reference_encoder(probe):
            return cached_encoder
    return reference_encoder


def _encode_individually(
    tokenizer: Tokenizer, id_type: np.dtype, texts: pa.Array
) -> pa.Array:
    ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )
    return pa.array(
        (np.array(text_ids, id_type).tobytes() for text_ids in ids), pa.binary()
    )


def _encode_vectorized(
    tokenizer: Tokenizer, merges: WordMerges, id_type: np.dtype, words: pa.Array
) -> pa.Array:
    """Encode words with vectorized BPE, falling back to the tokenizer for unsupported words."""
    mask = merges.covers(words)
    supported = words.filter(mask)
    unsupported = words.filter(~mask)
    slices = slice_by_size(pc.binary_length(supported).to_numpy(), _MERGE_BATCH_BYTES)
    ids = [
        *(merges.encode(supported[s], id_type) for s in slices),
        _encode_individually(tokenizer, id_type, unsupported),
    ]
    return pa.concat_arrays(ids).take(
        np.where(mask, np.cumsum(mask), len(supported) + np.cumsum(~mask)) - 1
    )


def _row_hashes(doc_ids: pa.Array, ids: pa.Array, id_type: np.dtype) -> np.ndarray:
    """Compute the ``xxhash64`` of each ``doc_id`` and its token IDs cast to ``ID_TYPE``."""
    values, counts = unpack_records(ids, id_type)
    hashes = []
    for doc_id, (start, end) in zip(
        doc_ids.to_pylist(), pairwise(lengths_to_offsets(counts).tolist()), strict=True
    ):
        seed = (
            _HASH_SEED
            if doc_id is None
            else xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), _HASH_SEED)
        )
        hashes.append(xxh64_intdigest(values[start:end].astype(ID_TYPE), seed))
    return np.array(hashes, np.uint64).view(np.int64)
