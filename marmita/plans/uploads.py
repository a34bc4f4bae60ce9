"""Jobs that process JSON array files uploaded by source systems, given as ``file_path`` and ``file_text``."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    negative,
    nullif,
    octet_length,
    sha2,
    struct,
    when,
)

from marmita.domain.schemas import (
    CREDIT_CARD_RECORD,
    MERCHANT_CONTRACT_RECORD,
    MERCHANT_PROFILE_RECORD,
)
from marmita.functions.columns import first_matching_label
from marmita.functions.json_values import (
    OBJECT_TYPE,
    Fields,
    object_schema,
    only,
    variant_as_type,
    typed_fields,
)
from marmita.functions.times import parse_date
from marmita.lake import Lake
from marmita.operators.dedup import keep_last
from marmita.operators.joins import lookup
from marmita.operators.ordered import with_position
from marmita.operators.profiling import observe_counts
from marmita.operators.schemaless import expand_json_keys
from marmita.operators.shaping import union_by_name
from marmita.plans.silver import PublishResult, publish
from marmita.sources.landing import (
    filter_uploads_by_source,
    inspect_uploads,
    get_unreadable_uploads,
    explode_upload_records,
)
from marmita.workspace import cached, materialize

log = logging.getLogger(__name__)

_PROFILE_FIELDS = only(
    MERCHANT_PROFILE_RECORD,
    "city",
    "min_order",
    "group_id",
    "shift_opening",
    "shift_closing",
    "cnpj",
)
_CONTRACT_FIELDS = only(
    MERCHANT_CONTRACT_RECORD,
    "name",
    "contract_type",
    "category",
    "sub_category",
    "delivery_time",
    "cnpj",
)


def manifest(files: DataFrame) -> DataFrame:
    """List each upload's batch, state, record count and size, and the earlier upload it duplicates, if any.

    File contents are read once and compared by SHA-256 hash, so they are never shuffled.
    """
    content_key = concat_ws("/", "system_name", "entity", sha2("file_text", 256))
    metadata = inspect_uploads(files, object_schema([])).select(
        "file_path",
        "system_name",
        "entity",
        "batch_time",
        "state",
        array_size("records").cast("bigint").alias("record_count"),
        octet_length("file_text").cast("bigint").alias("size_bytes"),
        when(col("state") == "ok", content_key).alias("content"),
    )
    metadata = materialize(metadata, "manifest")
    # Within a folder, paths sort by batch time.
    by_content = metadata.dropna(subset="content").groupBy("content")
    originals = by_content.agg(
        F.min("file_path").alias("original"), count("*").alias("uploads")
    ).filter("uploads > 1")
    with_copy_of = lookup(metadata, originals, "content").withColumn(
        "copy_of", nullif("original", "file_path")
    )
    return with_copy_of.drop(*originals.columns)


def credit_cards(files: DataFrame, lake: Lake) -> PublishResult:
    """Publish every record from the readable credit card uploads, with its file path, position and batch time."""
    with cached(
        _parse_uploads(
            filter_uploads_by_source(files, "mssql", "credit_card"),
            object_schema(CREDIT_CARD_RECORD),
        )
    ) as uploads:
        fields = typed_fields(col("record"), CREDIT_CARD_RECORD)
        cards = (
            explode_upload_records(uploads, "file_path", "batch_time")
            .select("file_path", "position", "batch_time", *fields)
            .withColumnRenamed("credit_card_expiry_date", "expiry_date")
            .withColumn("expiry_date", parse_date("expiry_date"))
        )
        return _publish(cards, get_unreadable_uploads(uploads), lake, "credit_cards")


def union_merchant_uploads(files: DataFrame, lake: Lake) -> PublishResult:
    """Publish all readable merchant uploads as one table with a merged schema, without deduplicating.

    ``batch_id`` numbers the uploads chronologically from 1. Only the file paths are sorted to assign it.
    """
    with cached(
        _parse_uploads(filter_uploads_by_source(files, "kafka", "merchants"))
    ) as uploads:
        numbered = with_position(
            uploads.filter(isnotnull("records")).select("file_path"), ["file_path"]
        ).rows
        batch_ids = numbered.selectExpr("file_path", "position + 1 AS batch_id")
        records = explode_upload_records(
            uploads.join(batch_ids, "file_path"), "batch_id"
        )
        merchants = expand_json_keys(records, "record", MERCHANT_PROFILE_RECORD)
        return _publish(
            merchants, get_unreadable_uploads(uploads), lake, "merchant_batches"
        )


def build_merchant_master(files: DataFrame, lake: Lake) -> PublishResult:
    """Publish one row per merchant from a full outer join of its latest profile and latest contract."""
    feeds = filter_uploads_by_source(files, "kafka", "merchants").union(
        filter_uploads_by_source(files, "salesforce", "merchants")
    )
    with cached(_parse_uploads(feeds)) as uploads:
        records = explode_upload_records(
            uploads, "file_path", "system_name", "batch_time"
        )
        records = records.withColumn(
            "merchant_id", variant_as_type(col("record.merchant_id"), "bigint")
        )
        profiles = _get_latest_records(records, "kafka", "profile", _PROFILE_FIELDS)
        contracts = _get_latest_records(
            records, "salesforce", "contract", _CONTRACT_FIELDS
        )
        found_in = first_matching_label(
            {"profile": isnull("contract"), "contract": isnull("profile")},
            default="both",
        )
        merchants = profiles.join(contracts, "merchant_id", "full").select(
            "merchant_id", found_in.alias("found_in"), "profile.*", "contract.*"
        )
        null_key_records = records.filter(isnull("merchant_id")).selectExpr(
            "file_path", "'null_key' AS reason", "position", "to_json(record) AS record"
        )
        return _publish(
            merchants,
            union_by_name([get_unreadable_uploads(uploads), null_key_records]),
            lake,
            "merchants",
        )


def _get_latest_records(
    records: DataFrame, system: str, feed: str, fields: Fields
) -> DataFrame:
    """Return each merchant's latest record from ``system`` as a struct named ``feed``.

    If a merchant appears more than once in the latest file that contains it, the first record is used.
    """
    system_records = records.filter(
        (col("system_name") == system) & isnotnull("merchant_id")
    )
    versions = system_records.select(
        "merchant_id", "batch_time", "position", *typed_fields(col("record"), fields)
    )
    latest = keep_last(
        versions, ["merchant_id"], struct("batch_time", negative("position"))
    )
    columns = (
        col(name).alias(f"{feed}_cnpj") if name == "cnpj" else name for name in fields
    )
    return latest.select("merchant_id", struct(*columns).alias(feed))


def _parse_uploads(files: DataFrame, record_schema: str = OBJECT_TYPE) -> DataFrame:
    """Parse uploads once for all of a job's outputs, retaining ``file_text`` only for unreadable files."""
    uploads = inspect_uploads(files, record_schema)
    return uploads.withColumn("file_text", when(isnull("records"), col("file_text")))


def _publish(
    accepted: DataFrame, rejected: DataFrame, lake: Lake, table: str
) -> PublishResult:
    rejected, counts = observe_counts(rejected, files=isnotnull("file_text"))
    published = publish(accepted, rejected, lake, table)
    log.info(
        "%s: skipped %d unreadable files; see %s",
        table,
        counts.get["files"],
        lake.quarantine(table),
    )
    return published
