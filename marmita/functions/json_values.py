"""Strict JSON parsing and null-preserving serialization.

``from_json`` accepts trailing garbage and coerces numbers to strings to fit the schema. Here the input must
be exactly one JSON value, and each field stays a VARIANT until its JSON type is validated, so an invalid
field becomes null without affecting other fields.
"""

import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    raise_error,
    schema_of_variant,
    str_to_map,
    struct,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from marmita.functions.columns import ColumnOrName, evaluate_once, quoted
from marmita.functions.numbers import finite

OBJECT_TYPE = "map<string,variant>"
# Spark's size limit for a single VARIANT.
MAX_VALUE_BYTES = 128 << 20

Fields = Mapping[str, str]
Encoders = Mapping[type[DataType], Callable[[Column], Column]]

# Input is parsed as ``[<text>,<sentinel>]``. The sentinel is the second element only if the text is exactly
# one complete JSON value. It is random so that the input cannot spoof it.
_END_SENTINEL = secrets.randbits(62)
_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# By default Spark omits null fields and truncates timestamps to milliseconds.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_json(
    df: DataFrame, name: str, text: ColumnOrName, schema: str = OBJECT_TYPE
) -> DataFrame:
    """Add a column with ``text`` parsed as ``schema``, a Spark type whose leaves are VARIANT.

    The column is null for invalid JSON, and any part that does not match the schema is also null. Input over
    the VARIANT size limit raises an error instead of being treated as invalid.
    """
    wrapped = from_json(
        concat(lit("["), text, lit(f",{_END_SENTINEL}]")),
        "array<variant>",
        _PARSE_OPTIONS,
    )
    size_error = raise_error(f"A JSON text has more than {MAX_VALUE_BYTES} bytes")
    wrapped = when(octet_length(text) > MAX_VALUE_BYTES, size_error).otherwise(wrapped)
    is_single_value = try_variant_get(get(name, 1), "$", "bigint") == _END_SENTINEL
    value = when(is_single_value, try_variant_get(get(name, 0), "$", schema))
    return evaluate_once(evaluate_once(df, name, wrapped), name, value)


def with_json_array(
    df: DataFrame, name: str, text: ColumnOrName, element_schema: str = OBJECT_TYPE
) -> DataFrame:
    """Like :func:`with_json`, but for a JSON array that may exceed the VARIANT size limit.

    Each element is parsed as a separate VARIANT. The column is null if a single element exceeds the limit.
    """
    wrapped = concat(lit("["), text, lit(f",[{_END_SENTINEL}]]"))
    wrapped = from_json(wrapped, "array<array<variant>>", _PARSE_OPTIONS)
    is_single_value = (
        try_variant_get(get(get(name, 1), 0), "$", "bigint") == _END_SENTINEL
    )
    elements = transform(
        get(name, 0), lambda element: try_variant_get(element, "$", element_schema)
    )
    return evaluate_once(
        evaluate_once(df, name, wrapped), name, when(is_single_value, elements)
    )


def object_schema(keys: Iterable[str]) -> str:
    """Build a struct schema that reads only ``keys`` from a JSON object, each as a VARIANT."""
    return "struct<" + ",".join(f"{quoted(key)}:variant" for key in keys) + ">"


def only(fields: Fields, *keys: str) -> Fields:
    """Return the subset of declared fields named in ``keys``."""
    return {key: fields[key] for key in keys}


def variant_as_type(value: Column, data_type: str) -> Column:
    """A VARIANT as string, bigint, double, boolean or array<bigint>; null if it is anything else."""
    actual = schema_of_variant(value)
    match data_type:
        case "string" | "bigint" | "boolean":
            return when(
                actual == data_type.upper(), try_variant_get(value, "$", data_type)
            )
        case "double":
            return when(
                ~actual.isin("STRING", "BOOLEAN"),
                try_variant_get(value, "$", data_type),
            )
        case "array<bigint>":
            # Reparsing the JSON is about three times faster than casting element by element.
            return when(
                actual.isin("ARRAY<BIGINT>", "ARRAY<VOID>"),
                from_json(value.cast("string"), data_type),
            )
    raise ValueError(f"A JSON field cannot be declared as {data_type}")


def typed_fields(record: Column, fields: Fields) -> list[Column]:
    """Return a typed column for each declared field of a parsed object."""
    return [
        variant_as_type(record[key], data_type).alias(key)
        for key, data_type in fields.items()
    ]


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a VARIANT: null, boolean, string, array, object or number."""
    type_names = str_to_map(
        lit("VOID:null,BOOLEAN:boolean,STRING:string,ARRAY:array,OBJECT:object")
    )
    return coalesce(
        type_names[substring_index(schema_of_variant(value), "<", 1)], lit("number")
    )


def prepare_for_json(df: DataFrame, encoders: Encoders | None = None) -> DataFrame:
    """Replace NaN and infinite values, which JSON cannot represent, with null at every nesting level.

    ``encoders`` supplies conversions for additional data types.
    """
    encoders = {DoubleType: finite, FloatType: finite, **(encoders or {})}
    return df.withColumns(
        {
            field.name: _encode_value(col(quoted(field.name)), field.dataType, encoders)
            for field in df.schema
            if _needs_encoding(field.dataType, encoders)
        }
    )


def to_json_records(df: DataFrame, beside: Sequence[str] = ()) -> DataFrame:
    """Serialize rows to a single-line JSON ``record``, preserving nulls. Columns in ``beside`` stay separate."""
    record_cols = [quoted(name) for name in df.columns if name not in beside]
    return prepare_for_json(df).select(
        *beside, to_json(struct(*record_cols), WRITE_OPTIONS).alias("record")
    )


def _needs_encoding(data_type: DataType, encoders: Encoders) -> bool:
    match data_type:
        case StructType():
            return any(_needs_encoding(field.dataType, encoders) for field in data_type)
        case ArrayType():
            return _needs_encoding(data_type.elementType, encoders)
        case MapType():
            return _needs_encoding(data_type.valueType, encoders)
    return type(data_type) in encoders


def _encode_value(value: Column, data_type: DataType, encoders: Encoders) -> Column:
    match data_type:
        case StructType():
            record = value
            for field in data_type:
                if _needs_encoding(field.dataType, encoders):
                    encoded_field = _encode_value(
                        value[field.name], field.dataType, encoders
                    )
                    record = record.withField(quoted(field.name), encoded_field)
            return record
        case ArrayType():
            return transform(
                value,
                lambda element: _encode_value(element, data_type.elementType, encoders),
            )
        case MapType():
            return transform_values(
                value,
                lambda _, entry: _encode_value(entry, data_type.valueType, encoders),
            )
    return encoders[type(data_type)](value)
