"""Deduplicate substrings across documents using suffix arrays.

A byte is a *duplicate* if it falls in a window of ``min_length`` bytes that also occurs in a document with
a smaller id (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022). No corpus-wide
suffix array is built. Instead, :mod:`marmita.llm.stretches` co-locates text that may share windows, and each
task sorts the suffixes of one bounded block at a time. When a very frequent passage is salted across many
blocks, a final stage compares only the first occurrences from each block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    isnotnull,
    isnull,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from marmita.llm.arrays import (
    changes,
    lengths_to_offsets,
    pack_records,
    ragged_range,
    runs,
    slice_by_size,
    unpack_records,
)
from marmita.llm.corpus import (
    NULL_ID,
    ROW_KEY,
    as_doc_id,
    keyed_rows,
    keyed_texts,
    text_bytes,
)
from marmita.llm.stretches import route_chunks
from marmita.llm.suffix_array import common_prefix_lengths, sort_suffixes
from marmita.operators.joins import lookup
from marmita.workspace import IntermediateTables, materialize

MIN_LENGTH = 50
OCCURRENCES_PER_ROUTE = 256

_SORT_BATCH_BYTES = 1 << 19
_WINDOWS_PER_BATCH = 1 << 15
_MATCHES_SCHEMA = "id LONG, text_hash LONG, start LONG, end LONG, undecided BINARY"


def find_duplicate_spans(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    copies_per_route: int = OCCURRENCES_PER_ROUTE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the duplicate ``spans`` and the ``remaining`` bytes for each row.

    Spans are sorted, maximal ``[start, end)`` byte ranges. All windows are matched against the original input.
    Duplicates within a document or between rows with the same id are ignored, and texts shorter than
    ``min_length`` have no spans. ``copies_per_route`` only affects load balancing, never the result.
    """
    texts_df = keyed_texts(documents)
    return _with_spans(texts_df, texts_df, min_length, copies_per_route).select(
        as_doc_id("id").alias("doc_id"),
        octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(col("text"), col("spans"), whole_characters=False).alias(
            "remaining"
        ),
    )


def remove_duplicate_spans(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from ``text`` and drop fully duplicated rows.

    Characters only partly covered by a span are kept, so texts remain valid UTF-8. Rows without
    duplicate spans, including null and empty texts, are returned unchanged.
    """
    df = _with_spans(
        keyed_rows(documents), keyed_texts(documents), min_length, OCCURRENCES_PER_ROUTE
    )
    has_spans = size("spans") > 0
    is_fully_duplicated = has_spans & (
        get("spans", 0)["end"] - get("spans", 0)["start"] == octet_length("row.text")
    )
    remaining_bytes = _remove_spans(
        text_bytes(when(has_spans, col("row.text"))),
        col("spans"),
        whole_characters=True,
    )
    text = when(has_spans, remaining_bytes.cast("string")).otherwise(col("row.text"))
    return (
        df.filter(~is_fully_duplicated)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_spans(
    df: DataFrame, texts_df: DataFrame, min_length: int, copies_per_route: int
) -> DataFrame:
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    with IntermediateTables(texts_df.sparkSession, "repeats") as intermediates:
        chunks_df = route_chunks(texts_df, min_length, copies_per_route)
        partitioned_df = chunks_df.repartition("route").sortWithinPartitions("route")
        matches_df = intermediates.store(
            partitioned_df.mapInArrow(
                lambda batches: _find_duplicate_ranges(batches, min_length),
                _MATCHES_SCHEMA,
            )
        )
        duplicates_df = matches_df.filter(isnull("undecided")).unionByName(
            _resolve_salted_windows(matches_df.filter(isnotnull("undecided")))
        )
        spans_df = materialize(_merge_overlaps(duplicates_df), "repeats")
    return df.join(spans_df, ROW_KEY, "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _find_duplicate_ranges(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges, plus the first occurrences of windows on salted routes, marked as ``undecided``."""
    for block in _batch_by_route(batches):
        data, sizes = unpack_records(block["text"])
        row_indices = np.repeat(np.arange(len(block)), sizes)
        offsets = np.arange(len(data)) - lengths_to_offsets(sizes)[row_indices]
        is_window_start = offsets + window_size <= sizes[row_indices]
        doc_ids = np.where(
            is_window_start, block["id"].to_numpy()[row_indices], NULL_ID
        )
        is_duplicate = is_window_start & _occurs_in_earlier_document(
            data, doc_ids, window_size
        )

        starts, counts = runs(changes(is_duplicate, row_indices))
        starts, counts = starts[is_duplicate[starts]], counts[is_duplicate[starts]]
        yield _build_match_batch(
            block,
            row_indices[starts],
            offsets[starts],
            counts + window_size - 1,
            pa.nulls(len(starts), pa.binary()),
        )

        unresolved_starts = np.flatnonzero(
            is_window_start
            & ~is_duplicate
            & block["salted"].to_numpy(zero_copy_only=False)[row_indices]
        )
        for batch_start in range(0, len(unresolved_starts), _WINDOWS_PER_BATCH):
            starts = unresolved_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            lengths = np.full(len(starts), window_size)
            windows = pack_records(data[ragged_range(starts, lengths)], lengths)
            yield _build_match_batch(
                block, row_indices[starts], offsets[starts], lengths, windows
            )


def _occurs_in_earlier_document(
    data: np.ndarray, doc_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the positions whose window also occurs in a document with a smaller id."""
    suffixes = sort_suffixes(data, window_size)
    starts, counts = runs(
        common_prefix_lengths(data, suffixes, window_size) < window_size
    )
    suffix_doc_ids = doc_ids[suffixes]
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffixes] = suffix_doc_ids > np.repeat(
        np.minimum.reduceat(suffix_doc_ids, starts), counts
    )
    return is_duplicate


def _build_match_batch(
    block: pa.RecordBatch,
    row_indices: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    unresolved_windows: pa.Array,
) -> pa.RecordBatch:
    starts = block["start"].to_numpy()[row_indices] + offsets
    key_columns = {name: block[name].take(row_indices) for name in ROW_KEY}
    return pa.record_batch(
        {
            **key_columns,
            "start": starts,
            "end": starts + lengths,
            "undecided": unresolved_windows,
        }
    )


def _batch_by_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by route into blocks small enough to sort quickly, without splitting a route."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts, counts = runs(changes(rows["route"].to_numpy()))
        route_bytes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), starts)
        bounds = lengths_to_offsets(counts)
        blocks = [
            rows[bounds[route_slice.start] : bounds[route_slice.stop]]
            for route_slice in slice_by_size(route_bytes, _SORT_BATCH_BYTES)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _resolve_salted_windows(windows_df: DataFrame) -> DataFrame:
    """Return the windows that are first in their block but also occur in an earlier document in the corpus."""
    id_bounds_df = windows_df.groupBy("undecided").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    shared_windows_df = id_bounds_df.filter("first_id < last_id").drop("last_id")
    return (
        lookup(windows_df, shared_windows_df, "undecided", "inner")
        .filter("first_id < id")
        .drop("first_id")
    )


def _merge_overlaps(ranges_df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = ranges_df.withColumn(
        "gap", col("start") > max_previous_end
    ).withColumn("span", count_if("gap").over(window_spec))
    spans_df = numbered_df.groupBy(*ROW_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans_df.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists, strict=True)
        return pa.array(
            (
                _remove_spans_from_bytes(text.as_py(), spans.as_py(), whole_characters)
                for text, spans in rows
            ),
            pa.binary(),
        )

    return arrow_udf(remove_from_batch, "binary")(text, spans)


def _remove_spans_from_bytes(
    text: bytes, spans: list[dict], whole_characters: bool
) -> bytes:
    def splits_character(offset: int) -> bool:
        return whole_characters and offset < len(text) and 0x80 <= text[offset] < 0xC0

    pieces, previous_end = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        while start < end and splits_character(start):
            start += 1
        while start < end and splits_character(end):
            end -= 1
        pieces.append(text[previous_end:start])
        previous_end = end
    return b"".join([*pieces, text[previous_end:]])
