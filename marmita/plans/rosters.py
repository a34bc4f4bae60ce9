"""Jobs for the crew roster feed: ``{"number": 2, "people": [{"craft": ..., "name": ...}, ...]}``."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from marmita.functions.json_values import (
    object_schema,
    variant_as_type,
    typed_fields,
    with_json,
)
from marmita.functions.text import render
from marmita.lake import Lake
from marmita.sources.http import is_success
from marmita.sources.reports import replace_lines
from marmita.sources.snapshots import replace_snapshot

Crew = Sequence[Mapping[str, str]]

GREETING = "Hello! :)"
LINE_TEMPLATE = "{name} is currently in space flying on the {craft}! {greeting}"
# Default crew, used when the request fails or the response is incomplete.
FALLBACK_CREW = tuple(
    {"name": f"Crew {n}", "craft": "Alpha" if n <= 9 else "Beta"} for n in range(1, 13)
)

_PERSON_FIELDS = {"name": "string", "craft": "string"}
_PEOPLE_SCHEMA = "array<struct<name:string,craft:string>>"


def parse_rosters(responses: DataFrame) -> DataFrame:
    """Parse ``head_count`` and ``people`` from roster responses; each is null if missing or the request failed."""
    body = when(is_success("http_status"), col("body"))
    schema = f"struct<number:variant,people:array<{object_schema(_PERSON_FIELDS)}>>"
    parsed = with_json(
        responses.filter(col("feed") == "roster"), "roster", body, schema
    )
    people = transform(
        "roster.people", lambda person: struct(*typed_fields(person, _PERSON_FIELDS))
    )
    head_count = variant_as_type(col("roster.number"), "bigint")
    return parsed.select(
        "response_id", head_count.alias("head_count"), people.alias("people")
    )


def with_fallback(rosters: DataFrame, fallback: Crew = FALLBACK_CREW) -> DataFrame:
    """Use ``fallback`` for both ``head_count`` and ``people`` if either is null, and set ``used_fallback``."""
    is_complete = isnotnull("head_count") & isnotnull("people")
    fallback_people = from_json(
        lit(json.dumps([dict(person) for person in fallback])), _PEOPLE_SCHEMA
    )
    return rosters.select(
        "response_id",
        when(is_complete, col("head_count"))
        .otherwise(len(fallback))
        .alias("head_count"),
        (~is_complete).alias("used_fallback"),
        when(is_complete, col("people")).otherwise(fallback_people).alias("people"),
    )


def explode_crew_members(rosters: DataFrame) -> DataFrame:
    """Explode ``people`` into one row per person, with their zero-based ``position`` in the array."""
    passthrough_columns = [
        name for name in rosters.columns if name not in ("response_id", "people")
    ]
    people = rosters.select(
        "*", posexplode_outer("people").alias("position", "person")
    ).dropna(subset="position")
    return people.select("response_id", "position", *passthrough_columns, "person.*")


def write_roster_report(
    responses: DataFrame,
    lake: Lake,
    fallback: Crew = FALLBACK_CREW,
    greeting: str = GREETING,
) -> DataFrame:
    """Store each response's roster, and write a report line for each person with a non-null name and craft."""
    rosters = replace_snapshot(
        with_fallback(parse_rosters(responses), fallback), lake.silver("rosters")
    )
    people = explode_crew_members(rosters).withColumn(
        "line", render(LINE_TEMPLATE, greeting=lit(greeting))
    )
    replace_lines(people, "line", lake.report("rosters"))
    return people
