"""DuckDB SQL equivalent of the only query in :mod:`marmita.queries.generation` that uses no random values."""

STAMP_BATCH = (
    "SELECT * REPLACE ('2024-12-31 12:00:10.999' AS dt_current_timestamp) FROM payments"
)
