"""Queries over a document store export with the columns ``seq``, ``collection_name`` and ``doc``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when

from marmita.domain.schemas import PAYMENT_DOCUMENT, USER_DOCUMENT
from marmita.functions.extended_json import read_date, read_object_id
from marmita.functions.json_values import (
    Fields,
    object_schema,
    only,
    variant_as_type,
    with_json,
)
from marmita.functions.numbers import sum_cents, to_cents
from marmita.operators.dedup import last_per_key
from marmita.operators.schemaless import profile_field_types
from marmita.operators.shaping import project
from marmita.sources.documents import parse_documents


def filter_collection(docs: DataFrame, collection: str) -> DataFrame:
    return docs.filter(col("collection_name") == collection)


def describe_collections(docs: DataFrame) -> DataFrame:
    """Profile each collection's top-level fields: JSON types, missing values and type conflicts."""
    return profile_field_types(
        with_json(docs, "document", "doc"), "collection_name", "document"
    )


def unwrap_extended_json(docs: DataFrame) -> DataFrame:
    """Extract each document's object ID, ``uuid`` and last access time as typed columns, null if unparseable."""
    parsed = with_json(
        docs, "document", "doc", object_schema(["_id", "uuid", "last_access_time"])
    )
    return parsed.select(
        "seq",
        "collection_name",
        isnotnull("document").alias("parsed"),
        read_object_id(col("document._id")).alias("object_id"),
        variant_as_type(col("document.uuid"), "string").alias("uuid"),
        read_date(col("document.last_access_time")).alias("last_access_time"),
    )


def aggregate_payments_by_payer(docs: DataFrame) -> DataFrame:
    """Aggregate payments by payer and currency, and join the latest user document for the payer's CPF.

    Payments are aggregated and users deduplicated before the join to avoid skew and fan-out.
    """

    def get_latest_documents(collection: str, key: str, fields: Fields) -> DataFrame:
        return last_per_key(
            parse_documents(filter_collection(docs, collection), fields, ["seq"]).drop(
                "parsed"
            ),
            key,
        )

    payments = get_latest_documents(
        "payments",
        "uuid",
        only(PAYMENT_DOCUMENT, "uuid", "cpf", "currency", "amount", "status"),
    )
    users = get_latest_documents(
        "users", "cpf", only(USER_DOCUMENT, "cpf", "uuid", "city")
    )
    completed_cents = when(col("status") == "Completed", to_cents("amount"))
    by_payer = payments.filter(isnotnull("cpf")).groupBy("cpf", "currency")
    totals = by_payer.agg(
        count("*").alias("payment_count"),
        sum_cents(completed_cents).alias("completed_cents"),
    )
    return totals.join(
        project(users, "cpf", user_uuid="uuid", city="city"), "cpf", "left"
    )
