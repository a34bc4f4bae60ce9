"""Batch enrichment before landing: a batch timestamp and, optionally, user ids and tax IDs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from marmita.domain.schemas import BATCH_TIMESTAMP_COLUMN
from marmita.functions import tax_ids
from marmita.generation import specs
from marmita.generation.draws import RandomDraws

# Source systems send an array of user ids with each row. USER_ID is for tables that need a single id.
USER_ID = specs.integer(low=1, high=49_999)
USER_IDS = specs.integer_array(size=100, low=1, high=49_999)
CPF = specs.tax_id(tax_ids.CPF)
CNPJ = specs.tax_id(tax_ids.CNPJ)


def format_batch_timestamp(batch_time: datetime) -> str:
    """Format the batch's wall-clock time, truncated to milliseconds."""
    return batch_time.replace(tzinfo=None).isoformat(" ", "milliseconds")


def add_batch_timestamp(rows: DataFrame, batch_time: datetime) -> DataFrame:
    """Set the same batch timestamp on every row, overwriting any existing value."""
    return rows.withColumn(
        BATCH_TIMESTAMP_COLUMN, lit(format_batch_timestamp(batch_time))
    )


def assign(
    rows: DataFrame, key: str, seed: int, /, **column_specs: specs.Spec
) -> DataFrame:
    """Add or replace columns with deterministic random values for each ``key``."""
    draws = RandomDraws(seed, "enrichment", key)
    return rows.withColumns(
        {name: expr(spec(draws[name])) for name, spec in column_specs.items()}
    )


def enrich(
    rows: DataFrame,
    key: str,
    seed: int,
    batch_time: datetime,
    user_ids: bool = True,
    cpf: bool = True,
    cnpj: bool = True,
) -> DataFrame:
    """Add the batch timestamp and, unless disabled, a random ``user_id`` array, ``cpf`` and ``cnpj``."""
    optional_specs = {
        "user_id": (USER_IDS, user_ids),
        "cpf": (CPF, cpf),
        "cnpj": (CNPJ, cnpj),
    }
    enabled_specs = {
        name: spec for name, (spec, is_enabled) in optional_specs.items() if is_enabled
    }
    return assign(add_batch_timestamp(rows, batch_time), key, seed, **enabled_specs)
