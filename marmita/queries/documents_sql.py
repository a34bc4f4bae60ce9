"""DuckDB SQL reference queries for :mod:`marmita.queries.documents`."""

from marmita.domain.schemas import (
    MERCHANT_CONTRACT_RECORD,
    MERCHANT_PROFILE_RECORD,
    PAYMENT_DOCUMENT,
    USER_DOCUMENT,
)
from marmita.queries import duckdb_sql as sql

_DOCUMENTS = f"""(
    SELECT seq, collection_name, {sql.json_value("doc")} AS document
    FROM collection_docs
    WHERE json_type(document) = 'OBJECT')"""

USER_DOCUMENTS = f"""(
    SELECT seq, {sql.json_fields("document", USER_DOCUMENT)}
    FROM {_DOCUMENTS}
    WHERE collection_name = 'users')"""

PAYMENT_DOCUMENTS = f"""(
    SELECT seq, {sql.json_fields("document", PAYMENT_DOCUMENT)}
    FROM {_DOCUMENTS}
    WHERE collection_name = 'payments')"""

SCAN_DOCUMENTS = f"""
WITH members AS (
    SELECT collection_name, size, member.key AS field,
           CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number' WHEN 'BIGINT' THEN 'number'
                WHEN 'UBIGINT' THEN 'number' ELSE lower(member.type) END AS json_type
    FROM (SELECT *, count(*) OVER (PARTITION BY collection_name) AS size FROM {_DOCUMENTS}),
         json_each(document) AS member
)
SELECT collection_name, field, json_type, count(*) AS doc_count,
       (size - sum(count(*)) OVER same_field)::BIGINT AS missing_count,
       count(*) FILTER (json_type <> 'null') OVER same_field > 1 AS has_conflict
FROM members
GROUP BY collection_name, size, field, json_type
WINDOW same_field AS (PARTITION BY collection_name, field)
"""

_UTC_TIME = sql.iso_timestamp("iso", suffix=r"(\.\d{1,3})?Z")

NORMALIZE_EXTENDED_JSON = f"""
WITH wrapped AS (
    SELECT seq,
           {sql.json_field("document", "_id/$oid", "string")} AS oid,
           {sql.json_field("document", "uuid", "string")} AS uuid,
           {sql.json_field("document", "last_access_time/$date", "string")} AS iso,
           {sql.json_field("document", "last_access_time/$date/$numberLong", "string")} AS millis
    FROM {_DOCUMENTS}
)
SELECT seq, collection_name, wrapped.seq IS NOT NULL AS parsed,
       CASE WHEN regexp_full_match(oid, '[0-9a-fA-F]{{24}}') THEN lower(oid) END AS object_id,
       uuid,
       CASE WHEN regexp_full_match(millis, '-?[0-9]+')
                 AND TRY_CAST(millis AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(millis::BIGINT) ELSE {_UTC_TIME} END AS last_access_time
FROM collection_docs LEFT JOIN wrapped USING (seq)
"""

USER_PAYMENT_TOTALS = f"""
SELECT cpf, currency, count(*) AS payment_count,
       {sql.total_cents("if(status = 'Completed', amount, NULL)")} AS completed_cents,
       payer.uuid AS user_uuid, city
FROM {sql.last_rows(PAYMENT_DOCUMENTS, "uuid")}
LEFT JOIN {sql.last_rows(USER_DOCUMENTS, "cpf")} AS payer USING (cpf)
WHERE cpf IS NOT NULL
GROUP BY ALL
"""

_UPLOAD_PATH_PATTERN = (
    r"^landing/([^/]+)/([^/]+)/(\d{4})_(\d\d)_(\d\d)_(\d\d)_(\d\d)_(\d\d)\.json$"
)
_BATCH_TIME = sql.timestamp(
    rf"regexp_replace(file_path, '{_UPLOAD_PATH_PATTERN}', '\3-\4-\5 \6:\7:\8')"
)

_UPLOADS = f"""(
    SELECT *, {_BATCH_TIME} AS batch_time,
           if(batch_time IS NULL, NULL, split_part(file_path, '/', 2)) AS system_name,
           if(batch_time IS NULL, NULL, split_part(file_path, '/', 3)) AS entity,
           CASE WHEN batch_time IS NOT NULL AND json_type(content) = 'ARRAY'
                     AND list_has_all(['OBJECT'], json_type(content, '$[*]'))
                THEN json_extract(content, '$[*]') END AS records
    FROM (SELECT *, {sql.json_value("file_text")} AS content FROM landing_files))"""

UPLOADED_RECORDS = f"""(
    SELECT file_path, system_name || '/' || entity AS folder, batch_time, batch_id,
           unnest(range(len(records)))::INTEGER AS position, unnest(records) AS record
    FROM (
        SELECT *, row_number() OVER (PARTITION BY system_name, entity ORDER BY batch_time) AS batch_id
        FROM {_UPLOADS}
        WHERE records IS NOT NULL))"""

LANDING_MANIFEST = f"""
SELECT file_path, system_name, entity, batch_time,
       CASE WHEN batch_time IS NULL THEN 'stray' WHEN records IS NULL THEN 'corrupt'
            WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS state,
       len(records) AS record_count,
       strlen(file_text) AS size_bytes,
       CASE WHEN len(records) > 0 THEN nullif(first(file_path) OVER same_text, file_path) END AS copy_of
FROM {_UPLOADS}
WINDOW same_text AS (PARTITION BY system_name, entity, file_text ORDER BY batch_time)
"""

ACCUMULATE_BATCHES = f"""
SELECT batch_id, position, {sql.json_fields("record", MERCHANT_PROFILE_RECORD)}
FROM {UPLOADED_RECORDS}
WHERE folder = 'kafka/merchants'
"""

MERCHANT_MASTER = f"""
WITH latest AS (
    SELECT folder, record, {sql.json_field("record", "merchant_id", "bigint")} AS id
    FROM {UPLOADED_RECORDS}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, id ORDER BY batch_time DESC, position) = 1
), profile AS (
    SELECT {sql.json_fields("record", MERCHANT_PROFILE_RECORD)} FROM latest WHERE folder = 'kafka/merchants'
), contract AS (
    SELECT {sql.json_fields("record", MERCHANT_CONTRACT_RECORD)}
    FROM latest
    WHERE folder = 'salesforce/merchants'
)
SELECT merchant_id,
       CASE WHEN contract.merchant_id IS NULL THEN 'profile' WHEN profile.merchant_id IS NULL THEN 'contract'
            ELSE 'both' END AS found_in,
       city, min_order, group_id, shift_opening, shift_closing, profile.cnpj AS profile_cnpj,
       name, contract_type, category, sub_category, delivery_time, contract.cnpj AS contract_cnpj
FROM profile FULL JOIN contract USING (merchant_id)
"""
