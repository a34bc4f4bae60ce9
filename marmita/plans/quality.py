"""Data quality checks on the raw tables: contracts, tax IDs, foreign keys and key distributions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from marmita.functions.tax_ids import CNPJ, CPF, TaxId, without_punctuation
from marmita.lake import Lake
from marmita.operators import profiling
from marmita.operators.contracts import (
    VIOLATIONS,
    Contract,
    ContractError,
    check_rows,
    coerce_types,
    split_checked,
)
from marmita.operators.shaping import project, union_by_name, union_with_source
from marmita.sources.snapshots import replace_snapshot
from marmita.sources.tables import Tables
from marmita.workspace import run_in_parallel, materialize

TAX_ID_COLUMNS = {"cpf": CPF, "cnpj": CNPJ}

# Relationship name -> (child table, child column, parent table, parent column).
FOREIGN_KEYS = {
    "user": ("food_orders", "user_id", "app_users", "cpf"),
    "restaurant": ("food_orders", "restaurant_cnpj", "restaurants", "cnpj"),
    "menu": ("food_orders", "menu_id", "menu_items", "menu_id"),
    "driver": ("food_orders", "driver_license_number", "drivers", "license_number"),
    "payment": ("food_orders", "payment_id", "payments", "uuid"),
    "status": ("order_status", "order_id", "food_orders", "order_id"),
}

KEY_COLUMNS = {
    "food_orders": (
        "order_id",
        "user_id",
        "restaurant_cnpj",
        "menu_id",
        "driver_license_number",
        "payment_id",
    ),
    "order_status": ("order_id",),
    "payments": ("payment_id", "uuid"),
}

# Join and grouping keys that are known to be skewed.
SKEW_PRONE_COLUMNS = {
    "food_orders": ("user_id", "restaurant_cnpj", "driver_license_number"),
    "order_status": ("order_id",),
}


def enforce_contract(
    rows: DataFrame,
    contract: Contract,
    lake: Lake,
    order_by: str = "seq",
    strict: bool = False,
) -> DataFrame:
    """Write typed valid rows to silver, quarantine the raw invalid rows, and return all violations.

    With ``strict``, any violation raises :class:`ContractError` before anything is written.
    """
    checked = check_rows(rows, contract, order_by)
    if strict and (violation := checked.select(order_by, inline(VIOLATIONS)).first()):
        raise ContractError(
            f"{contract.table} breaks its contract, for example in {violation}"
        )
    valid, rejected = split_checked(materialize(checked, "checked"))
    writes = (
        partial(
            replace_snapshot,
            coerce_types(valid, contract),
            lake.silver(f"{contract.table}_checked"),
        ),
        partial(
            replace_snapshot, rejected, lake.quarantine(f"{contract.table}_checked")
        ),
    )
    _, quarantined = run_in_parallel(rows.sparkSession, writes)
    return quarantined.select(order_by, inline(VIOLATIONS))


def judge_tax_ids(rows: DataFrame, id_type: TaxId, column: str = "tax_id") -> DataFrame:
    """Validate each tax ID, adding the result as ``verdict`` and, for valid IDs, the ``formatted`` value."""
    normalized = rows.selectExpr(
        "*",
        f"{without_punctuation(column)} AS _digits",
        "try_cast(_digits AS BIGINT) AS _number",
    )
    verdict_expr = f"{id_type.verdict('_digits', '_number')} AS verdict"
    formatted_expr = (
        f"if(verdict = 'valid', {id_type.format('_digits')}, NULL) AS formatted"
    )
    return normalized.selectExpr(
        "* EXCEPT (_digits, _number)", verdict_expr, formatted_expr
    )


def validate_tax_ids(tables: Tables) -> DataFrame:
    """Validate the ``cpf`` or ``cnpj`` of every row in the given tables."""
    results = []
    for column, id_type in TAX_ID_COLUMNS.items():
        ids_by_table = {
            name: project(df, "seq", tax_id=column)
            for name, df in tables.items()
            if column in df.columns
        }
        if ids_by_table:
            results.append(judge_tax_ids(union_with_source(ids_by_table), id_type))
    return union_by_name(results)


def audit_foreign_keys(tables: Tables) -> DataFrame:
    """Report null keys, orphan rows and join fan-out for each foreign key in the raw tables."""
    audits = {
        relationship: profiling.audit_foreign_key(
            tables[child], child_key, tables[parent], parent_key
        )
        for relationship, (child, child_key, parent, parent_key) in FOREIGN_KEYS.items()
    }
    return union_with_source(audits, "link")


def profile_extracts(tables: Tables, order_by: str = "seq") -> DataFrame:
    """Profile each table's size, nulls and first record, returning one row per column."""
    return union_with_source(
        {name: profiling.profile_columns(df, order_by) for name, df in tables.items()}
    )


def profile_keys(tables: Tables) -> DataFrame:
    """Estimate distinct counts for the large tables' key columns, as a cheap sanity check on a load."""
    return union_with_source(
        {
            name: profiling.estimate_distinct(tables[name], keys)
            for name, keys in KEY_COLUMNS.items()
        }
    )


def find_hot_keys(tables: Tables, min_share: float = 0.01) -> DataFrame:
    """Find the key values that account for at least ``min_share`` of their table's rows."""
    hot_keys = {
        name: profiling.estimate_hot_values(tables[name], keys, min_share)
        for name, keys in SKEW_PRONE_COLUMNS.items()
    }
    return union_with_source(hot_keys)
