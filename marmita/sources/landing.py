"""The landing zone: ``landing/<system>/<entity>/``, with one batch per delivery.

Source systems upload each batch as a single file, ``<yyyy_MM_dd_HH_mm_ss>.json``, containing a JSON array.
These files are not splittable, so this module writes batches as directories of JSON Lines files instead.
"""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    size,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from marmita.domain.schemas import RAW_TABLES
from marmita.functions.columns import first_matching_label
from marmita.functions.json_values import MAX_VALUE_BYTES, OBJECT_TYPE, with_json_array
from marmita.functions.times import (
    BATCH_NAME_FORMAT,
    format_batch_name,
    parse_batch_name,
    parse_timestamp,
)
from marmita.lake import Lake
from marmita.sources.batches import (
    BATCH,
    append_batch,
    append_batches,
    batch_path,
    read_batches,
)
from marmita.sources.folders import Folder
from marmita.sources.tables import empty_table

_UPLOAD_PATH = r"\Alanding/([^/]+)/([^/]+)/([^/]+)\.json\z"


def land_batch(df: DataFrame, path: str, batch_time: datetime) -> bool:
    """Write ``df`` as one landing batch unless it already exists. Return whether it was written."""
    return append_batch(df, path, batch_time.strftime(BATCH_NAME_FORMAT), "json")


def land_batches(df: DataFrame, path: str, timestamp_col: str) -> list[str]:
    """Write one batch per distinct second in the string column ``timestamp_col`` and return the batch names.

    Rows without a parseable timestamp are dropped. If any batch already exists, none is written.
    """
    batched_df = df.withColumn(BATCH, format_batch_name(parse_timestamp(timestamp_col)))
    return append_batches(batched_df.filter(isnotnull(BATCH)), path, "json")


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the landed batches under ``path``, with their names in ``batch``. Filters on it prune partitions."""
    return read_batches(spark, path, schema, "json")


def read_landed_batch(
    spark: SparkSession, path: str, batch_time: datetime, schema: StructType
) -> DataFrame:
    """Read one batch without listing the others."""
    return spark.read.schema(schema).json(
        batch_path(path, batch_time.strftime(BATCH_NAME_FORMAT))
    )


def stream_landed(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream the records of each batch that lands under ``path``."""
    return (
        spark.readStream.schema(schema).options(**options).json(batch_path(path, "*"))
    )


def read_uploads(
    spark: SparkSession, lake: Lake, system: str, entity: str
) -> DataFrame:
    """Read each file uploaded by a source as ``file_path`` (starting at ``landing/``) and ``file_text``."""
    folder = Folder(spark, lake.landing(system, entity))
    prefix = f"landing/{system}/{entity}/"
    if not folder.exists():
        return empty_table(spark, StructType.fromDDL(RAW_TABLES["landing_files"]))
    name = substring_index("_metadata.file_path", prefix, -1)
    files = spark.read.load(folder.path, "binaryFile", recursiveFileLookup=True).filter(
        ~name.startswith(f"{BATCH}=")
    )
    uploads = files.select(concat(lit(prefix), name), col("content").cast("string"))
    if empty_files := [prefix + name for name in folder.empty_file_names()]:
        uploads = uploads.union(
            spark.createDataFrame(
                pa.table({"path": empty_files, "text": [""] * len(empty_files)})
            )
        )
    return uploads.toDF("file_path", "file_text")


def filter_uploads_by_source(files: DataFrame, system: str, entity: str) -> DataFrame:
    """Return the uploads for the given source system and entity."""
    return files.filter(col("file_path").startswith(f"landing/{system}/{entity}/"))


def inspect_uploads(files: DataFrame, record_schema: str = OBJECT_TYPE) -> DataFrame:
    """Add each upload's ``system_name``, ``entity``, ``batch_time``, ``state`` and parsed ``records``.

    The state is ``stray`` if the path does not match the expected pattern, ``corrupt`` if the content is not
    a JSON array of objects, ``empty`` for an empty array, and ``ok`` otherwise. ``records`` is null for
    ``stray`` and ``corrupt`` files.
    """
    timestamped_df = files.withColumn(
        "batch_time", parse_batch_name(regexp_extract("file_path", _UPLOAD_PATH, 3))
    )
    has_valid_path = isnotnull("batch_time")
    parsed_df = with_json_array(
        timestamped_df, "records", when(has_valid_path, col("file_text")), record_schema
    )
    is_readable = isnotnull("records") & forall(
        "records", lambda record: record.isNotNull()
    )
    state_conditions = {
        "stray": ~has_valid_path,
        "corrupt": ~is_readable,
        "empty": size("records") == 0,
    }
    return parsed_df.withColumns(
        {
            "system_name": when(
                has_valid_path, regexp_extract("file_path", _UPLOAD_PATH, 1)
            ),
            "entity": when(
                has_valid_path, regexp_extract("file_path", _UPLOAD_PATH, 2)
            ),
            "state": first_matching_label(state_conditions, default="ok"),
            "records": when(is_readable, col("records")),
        }
    )


def explode_upload_records(uploads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode inspected uploads into one row per ``record``, with its zero-based ``position`` in the file."""
    return uploads.select(
        *passthrough_cols, posexplode("records").alias("position", "record")
    )


def get_unreadable_uploads(uploads: DataFrame) -> DataFrame:
    """Return the inspected uploads whose state is ``stray`` or ``corrupt``, with that state as ``reason``.

    A file large enough to contain a record over Spark's size limit may be valid, so it gets a separate reason.
    """
    may_exceed_limit = (col("state") == "corrupt") & (
        octet_length("file_text") > MAX_VALUE_BYTES
    )
    reason = when(may_exceed_limit, "corrupt_or_record_too_large").otherwise(
        col("state")
    )
    return uploads.filter(isnull("records")).select(
        "file_path", reason.alias("reason"), "file_text"
    )
