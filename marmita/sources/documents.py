"""Read and write document collections as Extended JSON lines for exchange with a document store."""

import zlib
from calendar import timegm
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    isnotnull,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    right,
    struct,
)
from pyspark.sql.types import StructType

from marmita.functions.columns import ColumnOrName
from marmita.functions.extended_json import prepare_for_extended_json
from marmita.functions.json_values import (
    Fields,
    prepare_for_json,
    object_schema,
    typed_fields,
    with_json,
)
from marmita.functions.times import BATCH_NAME_FORMAT, format_batch_name, to_unix_millis
from marmita.lake import Lake
from marmita.operators.profiling import observe_counts
from marmita.sources.batches import (
    BATCH,
    BatchAlreadyExistsError,
    append_batch,
    append_batches,
    read_batches,
)
from marmita.sources.stores import Store

# ObjectId layout in hex digits: 8 for the batch time, 2 for the collection and 14 for the document number.
_NUMBER_DIGITS = 14


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` into a ``doc`` column, one unparsed line per row."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("doc")


def parse_documents(
    docs: DataFrame, fields: Fields, kept: Sequence[str] = ()
) -> DataFrame:
    """Parse ``doc`` and return the ``kept`` columns, a ``parsed`` flag (true for JSON objects) and ``fields``."""
    parsed = with_json(docs, "document", "doc", object_schema(fields))
    return parsed.select(
        *kept,
        isnotnull("document").alias("parsed"),
        *typed_fields(col("document"), fields),
    )


def append_documents(
    df: DataFrame, lake: Lake, collection: str, batch_time: datetime
) -> int:
    """Append each row as a new document, without deduplication, and return the number inserted.

    Each append needs a distinct ``batch_time``, at second precision, to keep the ObjectIds unique.
    """
    epoch_seconds = lit(timegm(batch_time.timetuple()))
    documents, counts = observe_counts(
        _to_documents(df, collection, epoch_seconds, monotonically_increasing_id())
    )
    if not append_batch(
        documents,
        lake.collection(collection),
        batch_time.strftime(BATCH_NAME_FORMAT),
        "json",
    ):
        raise BatchAlreadyExistsError(
            f"{collection} already holds a batch of {batch_time}"
        )
    return counts.get["rows"]


def insert_documents(df: DataFrame, store: Store) -> int:
    """Like :func:`append_documents`, but write directly through a document store connector, which assigns the IDs."""
    return store.write(prepare_for_json(df), append=True)


def append_document_batches(
    df: DataFrame, lake: Lake, collection: str, time_col: str, number_col: str
) -> list[str]:
    """Append multiple batches in one pass, skipping existing ones, and return the names added.

    The batch time (``time_col``) and document number (``number_col``, unique within a batch) are
    encoded in the ObjectId and dropped from the document's fields.
    """
    epoch_seconds = floor(to_unix_millis(time_col) / 1000)
    batched_df = df.withColumn(BATCH, format_batch_name(time_col))
    documents = _to_documents(
        batched_df, collection, epoch_seconds, col(number_col)
    ).drop(time_col, number_col)
    return append_batches(
        documents, lake.collection(collection), "json", skip_existing=True
    )


def read_collection(
    spark: SparkSession, lake: Lake, collection: str, schema: StructType
) -> DataFrame:
    """Read documents written by this module, returning the ``schema`` fields plus ``object_id`` and ``batch``."""
    schema_with_id = StructType(list(schema.fields)).add(
        "_id", StructType().add("$oid", "string")
    )
    documents = read_batches(spark, lake.collection(collection), schema_with_id, "json")
    return documents.withColumn("object_id", col("_id.`$oid`")).drop("_id")


def extract_document_number(object_id: ColumnOrName) -> Column:
    """Extract a document's number within its batch from an ObjectId generated by this module."""
    return conv(right(object_id, lit(_NUMBER_DIGITS)), 16, 10).cast("bigint")


def _to_documents(
    df: DataFrame, collection: str, epoch_seconds: Column, document_number: Column
) -> DataFrame:
    object_id = concat(
        lpad(F.hex(pmod(epoch_seconds, lit(2**32))), 8, "0"),
        lit(f"{zlib.crc32(collection.encode()) % 256:02x}"),
        lpad(F.hex(document_number), _NUMBER_DIGITS, "0"),
    )
    return prepare_for_extended_json(
        df.select(struct(lower(object_id).alias("$oid")).alias("_id"), "*")
    )
