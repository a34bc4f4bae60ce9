"""From JSON objects whose keys and types vary to tables. Objects come as ``map<string,variant>``."""

from collections.abc import Collection, Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    posexplode_outer,
    replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from marmita.functions.columns import quoted
from marmita.functions.json_values import (
    OBJECT_TYPE,
    Fields,
    json_type,
    variant_as_type,
)
from marmita.operators.joins import lookup
from marmita.operators.shaping import union_by_name
from marmita.workspace import materialize

RESCUED = "_rescued"
MAX_COLUMNS = 10_000

# For a key whose values are all of one of these kinds. Arrays, objects and mixed values stay VARIANT.
_COLUMN_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "integer": "bigint",
    "number": "double",
}


class TooManyKeysError(ValueError):
    """The objects have more distinct keys than a table should have columns; the keys are probably data."""


def profile_field_types(rows: DataFrame, group: str, record: str) -> DataFrame:
    """Per group, top-level ``field`` and ``json_type``: how many objects have it, and how many lack it.

    ``has_conflict`` marks fields that occur with several types other than null.
    """
    objects = rows.filter(isnotnull(record))
    members = objects.select(
        group, posexplode_outer(record).alias("place", "field", "value")
    )
    # Each object has one member in first place, or one null member if it is empty. Counting those
    # gives the number of objects without a second pass over them.
    counts = members.groupBy(group, "field", json_type("value").alias("json_type")).agg(
        F.count("*").alias("doc_count"),
        count_if(coalesce("place", lit(0)) == 0).alias("objects"),
    )
    counts = materialize(counts, "fields")
    sizes = counts.groupBy(group).agg(F.sum("objects").alias("size"))
    same_field = Window.partitionBy(group, "field")
    return lookup(counts.filter(isnotnull("field")), sizes, group).select(
        group,
        "field",
        "json_type",
        "doc_count",
        (col("size") - F.sum("doc_count").over(same_field)).alias("missing_count"),
        (count_if(col("json_type") != "null").over(same_field) > 1).alias(
            "has_conflict"
        ),
    )


def expand_json_keys(
    rows: DataFrame,
    record: str,
    declared: Fields | None = None,
    optional: Fields | None = None,
    dropped: Sequence[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Replace ``record`` by one column for each top-level key that any object has, but the ``dropped``.

    ``declared`` keys always get a column of their type, and ``optional`` ones if they occur; a value of another
    type is kept as JSON text in the map ``_rescued``. Every other key gets the type that all of its values
    have, or VARIANT. Its column's metadata holds that ``kind`` and the ``key``, as a name that is taken already,
    in any case, gets a number. More than ``max_columns`` keys raise :class:`TooManyKeysError`.
    """
    beside = [name for name in rows.columns if name != record]
    members = col(record)
    kinds = {
        key: kind
        for key, kind in _infer_key_types(rows, record, max_columns).items()
        if key not in dropped
    }
    fields = {
        **(declared or {}),
        **{key: kind for key, kind in (optional or {}).items() if key in kinds},
    }
    further = [key for key in kinds if key not in fields]
    names = _generate_unique_names(further, taken=[*beside, *fields, RESCUED])

    columns = [
        variant_as_type(members[key], data_type).alias(key)
        for key, data_type in fields.items()
    ]
    for key, name in zip(further, names, strict=True):
        value = try_variant_get(
            members[key], "$", _COLUMN_TYPES.get(kinds[key], "variant")
        )
        present = when(~is_variant_null(members[key]), value)
        columns.append(present.alias(name, metadata={"key": key, "kind": kinds[key]}))
    if not fields:
        return rows.select(*map(quoted, beside), *columns)

    placed = rows.select(*map(quoted, beside), *columns, members.alias(RESCUED))
    unplaced = array_compact(array(*(when(isnull(quoted(key)), key) for key in fields)))
    texts = map_from_arrays(
        unplaced, transform(unplaced, lambda key: _to_json_text(col(RESCUED)[key]))
    )
    return placed.withColumn(
        RESCUED, map_filter(texts, lambda _, text: text.isNotNull())
    )


def unpivot_to_key_values(rows: DataFrame, *kept: str) -> DataFrame:
    """The reverse of :func:`to_columns` for undeclared keys: a row of ``key``, ``kind`` and VARIANT ``value`` each."""
    members = [
        struct(
            lit(field.metadata["key"]),
            lit(field.metadata["kind"]),
            col(quoted(field.name)).cast("variant"),
        )
        for field in rows.schema
        if "key" in field.metadata
    ]
    listed = array(*members).cast("array<struct<key:string,kind:string,value:variant>>")
    return rows.select(*kept, inline(listed)).filter(isnotnull("value"))


def leaves(members: DataFrame) -> DataFrame:
    """For rows with a ``key`` and a VARIANT ``value``, one row per string, number or boolean at any depth.

    ``key`` gives way to ``path``, a JSON pointer, and ``json_type``. Each depth takes one pass over its values.
    """
    beside = members.drop("key", "value").columns
    found = []
    step = replace(replace("key", lit("~"), lit("~0")), lit("/"), lit("~1"))
    elements = transform(
        try_variant_get("value", "$", "array<variant>"),
        lambda value, place: struct(
            place.cast("string").alias("key"), value.alias("value")
        ),
    )
    children = coalesce(
        map_entries(try_variant_get("value", "$", OBJECT_TYPE)), elements
    )
    members = members.withColumn("path", lit(""))
    while True:
        placed = {
            "path": concat("path", lit("/"), step),
            "json_type": json_type("value"),
        }
        level = materialize(members.withColumns(placed).drop("key"), "leaves")
        found.append(level.filter(col("json_type").isin("string", "number", "boolean")))
        containers = level.filter(col("json_type").isin("array", "object"))
        if containers.isEmpty():
            return union_by_name(found)
        members = containers.select(*beside, "path", inline(children))


def _to_json_text(value: Column) -> Column:
    return when(~is_variant_null(value), to_json(value))


def _infer_key_types(rows: DataFrame, record: str, limit: int) -> dict[str, str]:
    """Every top-level key, in order, with what its values other than null have in common."""
    kind = when(schema_of_variant("value") == "BIGINT", "integer").otherwise(
        json_type("value")
    )
    members = rows.select(explode(record)).select(
        "key", when(~is_variant_null("value"), kind).alias("kind")
    )
    found = (
        members.groupBy("key").agg(collect_set("kind")).orderBy("key").take(limit + 1)
    )
    if len(found) > limit:
        raise TooManyKeysError(f"The objects have more than {limit} distinct keys")
    return {key: _resolve_common_type(set(kinds)) for key, kinds in found}


def _resolve_common_type(kinds: set[str]) -> str:
    if kinds == {"integer", "number"}:
        return "number"
    return kinds.pop() if len(kinds) == 1 else "mixed"


def _generate_unique_names(
    keys: Sequence[str], taken: Collection[str]
) -> Iterator[str]:
    """A column name for each key: the key, or else the key and a number that makes it no other key's name."""

    def folded(name: str) -> str:
        return "".join(letter.upper()[0].lower()[0] for letter in name)

    used = {"", *map(folded, taken)}
    wanted = set(map(folded, keys))
    for key in keys:
        numbered = (
            f"{key}_{number}"
            for number in count(2)
            if folded(f"{key}_{number}") not in used | wanted
        )
        name = next(numbered) if folded(key) in used else key
        used.add(folded(name))
        yield name
