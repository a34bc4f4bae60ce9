"""Shared conventions and helpers for document tables with an integer ``doc_id`` and a ``text`` column.

Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- a null ``doc_id`` is treated as the largest id and is returned as null;
- duplicate rows are separate documents, and each gets its own output row;
- empty input produces empty output;
- other columns are ignored regardless of their names, and filters pass them through unchanged.
"""

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    pmod,
    struct,
    translate,
    xxhash64,
    zeroifnull,
)

from marmita.functions.columns import ColumnOrName, to_column
from marmita.operators.joins import estimate_size_bytes

# Composite key that identifies a row across an operator's steps, even when ids are null or duplicated.
ROW_KEY = ["id", "text_hash"]
NULL_ID = 2**63 - 1

# Below this input size per core, Spark's default splits leave cores idle and a shuffle is cheap.
_REPARTITION_BYTES_PER_CORE = 4 << 20
_ROW_OVERHEAD_BYTES = 16


class Blocks(NamedTuple):
    """A DataFrame with a ``block`` column, and the number of blocks."""

    rows: DataFrame
    count: int


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all of ``<name>.parquet``, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string, including in all-null (NullType) columns."""
    return coalesce(to_column(text).cast("string"), lit(""))


def text_bytes(text: ColumnOrName = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def to_valid_utf8(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return make_valid_utf8(null_to_empty(text))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> list[Column]:
    """Return the non-null column expressions for :data:`ROW_KEY`."""
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID)).alias("id"),
        xxhash64("text").alias("text_hash"),
    ]


def as_doc_id(key_id: ColumnOrName) -> Column:
    """Convert an ``id`` from :func:`row_key` back to a nullable ``doc_id``."""
    return nullif(key_id, lit(NULL_ID))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the row key and text bytes of each document."""
    return documents.select(*row_key(), text_bytes().alias("text"))


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the row key and nest all input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*row_key(), struct("*").alias("row"))


def filter_by_row_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``documents`` for each row key in ``keys``."""
    return (
        keyed_rows(documents)
        .join(keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def is_held_out(num_folds: int) -> Column:
    """Flag rows in the one fold of ``num_folds`` that is held out from training. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work. Large inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < num_cores * _REPARTITION_BYTES_PER_CORE
    return df.repartition(num_cores, *df.columns) if is_small else df


def total_bytes(df: DataFrame) -> int:
    """Return the total text size in bytes, plus a per-row overhead so that empty texts still count."""
    return (
        df.agg(F.sum(zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )


def assign_blocks(df: DataFrame, block_bytes: int, at_least: int = 1) -> Blocks:
    """Assign rows to blocks of about ``block_bytes`` of text, so each fits in task memory at any corpus size.

    The block id is a hash of the row, so it is deterministic across task retries, and duplicate texts
    are spread across blocks by their ids.
    """
    num_blocks = max(at_least, math.ceil(total_bytes(df) / block_bytes))
    return Blocks(
        df.withColumn("block", pmod(xxhash64(*df.columns), lit(num_blocks))), num_blocks
    )
