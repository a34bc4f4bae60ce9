"""Queries over semi-structured sources: the document-store export and the uploaded JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from marmita.domain.schemas import MERCHANT_PROFILE_RECORD
from marmita.functions.json_values import variant_as_type
from marmita.lake import Lake
from marmita.operators.schemaless import leaves, unpivot_to_key_values
from marmita.operators.shaping import union_with_source
from marmita.plans import elt, exports, uploads
from marmita.sources.tables import read_table


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each collection's top-level keys: JSON types, missing counts and type conflicts."""
    return exports.describe_collections(read_table(spark, data_dir, "collection_docs"))


def snapshot_undeclared_collections(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write bronze snapshots with inferred schemas, then read back every document's leaf values."""
    docs = read_table(spark, data_dir, "collection_docs")
    snapshots = elt.snapshot_undeclared(docs, lake or Lake.scratch(spark)) or {
        None: docs.limit(0)
    }
    key_values = union_with_source(
        {name: unpivot_to_key_values(df, "seq") for name, df in snapshots.items()},
        "collection_name",
    )
    value = col("value")
    return leaves(key_values).select(
        col("collection_name").cast("string"),
        "seq",
        "path",
        col("kind").alias("column_type"),
        variant_as_type(value, "string").alias("text_value"),
        variant_as_type(value, "double").alias("number_value"),
        variant_as_type(value, "boolean").alias("flag_value"),
        when(col("kind") == "integer", variant_as_type(value, "bigint")).alias(
            "integer_value"
        ),
    )


def normalize_extended_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap each exported line's Extended JSON object ID and date into typed columns."""
    return exports.unwrap_extended_json(read_table(spark, data_dir, "collection_docs"))


def user_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment count and completed total per payer and currency, joined to users on CPF."""
    return exports.aggregate_payments_by_payer(
        read_table(spark, data_dir, "collection_docs")
    )


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each upload's batch, size, record count and parse state, and the earlier upload it duplicates, if any."""
    return uploads.manifest(read_table(spark, data_dir, "landing_files"))


def accumulate_batches(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Union all uploaded merchant batches into one table by column name."""
    merchants = uploads.union_merchant_uploads(
        read_table(spark, data_dir, "landing_files"), lake or Lake.scratch(spark)
    )
    return merchants.rows.select("batch_id", "position", *MERCHANT_PROFILE_RECORD)


def merchant_master(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build one current record per merchant by joining the profile and contract feeds."""
    return uploads.build_merchant_master(
        read_table(spark, data_dir, "landing_files"), lake or Lake.scratch(spark)
    ).rows
