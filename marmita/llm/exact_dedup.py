"""Sort-based exact deduplication. Equality is decided on full content, never on a hash alone.

Rows are range-partitioned on bounds sampled from the normalised bytes. Spark's external sort makes equal
texts adjacent, and each text is compared in full with its neighbour. Range bounds hold only a content
prefix, with a hash and the id as tie-breakers, so they stay small regardless of text length and a very
large duplicate group is split across partitions. Runs at either end of a sorted batch are "open": they may
continue in another batch. Only those are merged afterwards, again on full content.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    xxhash64,
)

from marmita.functions.columns import ColumnOrName
from marmita.llm.arrays import runs
from marmita.llm.corpus import (
    ROW_KEY,
    as_doc_id,
    filter_by_row_keys,
    null_to_empty,
    row_key,
)
from marmita.workspace import IntermediateTables, materialize

_RANGE_PREFIX_BYTES = 32
# Matches any run of ASCII whitespace except a single space, which is the common case and needs no replacement.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_DUPLICATE_FLAGS_SCHEMA = (
    "id LONG, text_hash LONG, text_sha256 STRING, keep_id LONG, group_size LONG, kept BOOLEAN,"
    " open_run LONG, open_content BINARY"
)


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    return regexp_replace(null_to_empty(text), _IRREGULAR_SPACE, " ")


def find_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents with identical normalised text.

    For every row, returns ``doc_id``, ``keep_id`` (the group's minimum id), ``group_size``, ``kept``
    and the ``text_sha256`` of the normalised text. Exactly one row per group is kept, even if the minimum
    id is duplicated. Null and empty texts form one group.
    """
    return _flag_duplicates(documents).select(
        as_doc_id("id").alias("doc_id"),
        as_doc_id("keep_id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_duplicates` keeps, with all columns and their original text."""
    return filter_by_row_keys(documents, _flag_duplicates(documents).filter("kept"))


def _flag_duplicates(documents: DataFrame) -> DataFrame:
    with IntermediateTables(documents.sparkSession, "copies"):
        flags_df = materialize(
            _sorted_contents(documents).mapInArrow(
                _find_duplicate_runs, _DUPLICATE_FLAGS_SCHEMA
            ),
            "copies",
        )
    closed_runs = flags_df.filter(isnull("open_run")).drop("open_run", "open_content")
    return closed_runs.unionByName(
        _merge_open_runs(flags_df.filter(isnotnull("open_run")))
    )


def _sorted_contents(documents: DataFrame) -> DataFrame:
    contents = documents.select(
        *row_key(), normalise_whitespace("text").cast("binary").alias("content")
    ).withColumns(
        {
            "lead": substring("content", 1, _RANGE_PREFIX_BYTES),
            "tie": xxhash64("content"),
            "origin": spark_partition_id(),
        }
    )
    partitioned_df = contents.repartitionByRange("lead", "tie", "id", "origin")
    return partitioned_df.sortWithinPartitions(
        "lead", "tie", "content", *ROW_KEY
    ).select(
        *ROW_KEY,
        "content",
        "tie",
        sha2("content", 256).alias("text_sha256"),
        monotonically_increasing_id().alias("position"),
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of identical content. The first row of each open run retains its content for merging."""
    for batch in batches:
        content = batch["content"]
        hashes = batch["tie"].to_numpy()
        is_run_start = np.r_[
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        ]
        starts, sizes = runs(is_run_start)
        run_start_indices = np.repeat(starts, sizes)
        is_open = (hashes == hashes[0]) | (hashes == hashes[-1])
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*ROW_KEY, "text_sha256")},
                "keep_id": batch["id"].take(run_start_indices),
                "group_size": np.repeat(sizes, sizes),
                "kept": is_run_start,
                "open_run": batch["position"].take(
                    pa.array(run_start_indices, mask=~is_open)
                ),
                "open_content": content.take(
                    pa.array(run_start_indices, mask=~(is_open & is_run_start))
                ),
            }
        )


def _merge_open_runs(flags_df: DataFrame) -> DataFrame:
    groups = (
        flags_df.filter("kept")
        .groupBy("open_content")
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.min("open_run").alias("first_run"),
            collect_list("open_run").alias("runs"),
        )
    )
    merged_runs = groups.select(
        explode("runs").alias("open_run"), "keep_id", "group_size", "first_run"
    )
    is_kept = col("kept") & (col("open_run") == col("first_run"))
    joined_df = flags_df.drop("keep_id", "group_size").join(merged_runs, "open_run")
    return joined_df.select(
        *ROW_KEY, "text_sha256", "keep_id", "group_size", is_kept.alias("kept")
    )
