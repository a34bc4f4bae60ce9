"""Round-trip tests between JSON objects and columns. All documents are synthetic."""

import json

import pytest
from pyspark.sql.functions import concat, expr, length, lit, repeat

from marmita.functions.json_values import with_json
from marmita.operators.schemaless import TooManyKeysError, expand_json_keys
from marmita.plans import uploads
from marmita.queries import documents
from marmita.sources.documents import parse_documents
from marmita.sources.landing import inspect_uploads
from marmita.sources.tables import read_table
from tests.support import make_raw_table, table, collect_sorted_tuples, write_raw_tables

UPLOAD_PATH = "landing/kafka/merchants/2024_01_01_00_00_00.json"
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    float: "number",
}


def expected_leaves(rows) -> list[tuple]:
    def infer_json_type(value) -> str:
        return JSON_TYPE_NAMES.get(type(value)) or (
            "integer" if -(2**63) <= value < 2**63 else "number"
        )

    def iter_leaves(path: str, key, value):
        path += "/" + str(key).replace("~", "~0").replace("/", "~1")
        if isinstance(value, dict | list):
            for member in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                yield from iter_leaves(path, *member)
        elif value is not None:
            yield path, value

    def parse_json_object(doc: str) -> dict:
        try:
            return parsed if isinstance(parsed := json.loads(doc), dict) else {}
        except ValueError:
            return {}

    members = [
        (name, seq, *member)
        for seq, name, doc in rows
        for member in parse_json_object(doc).items()
    ]
    types_by_field, leaves = {}, []
    for name, _, key, value in members:
        types_by_field.setdefault((name, key), set()).update(
            [] if value is None else [infer_json_type(value)]
        )
    for name, seq, key, value in members:
        types = types_by_field[name, key]
        common_type = (
            "number"
            if types == {"integer", "number"}
            else min(types) if len(types) == 1 else "mixed"
        )
        for path, leaf in iter_leaves("", key, value):
            text, flag = (
                leaf if type(leaf) is target_type else None
                for target_type in (str, bool)
            )
            number = float(leaf) if type(leaf) in (int, float) else None
            leaves.append(
                (
                    name,
                    seq,
                    path,
                    common_type,
                    text,
                    number,
                    flag,
                    leaf if common_type == "integer" else None,
                )
            )
    return sorted(leaves)


def test_expands_all_keys_or_raises_above_max_columns(spark):
    wide_df = with_json(
        table(spark, "doc STRING", [(json.dumps({f"k{n}": n for n in range(1005)}),)]),
        "parsed",
        "doc",
    )
    assert len(expand_json_keys(wide_df.drop("doc"), "parsed").columns) == 1005
    with pytest.raises(TooManyKeysError):
        expand_json_keys(wide_df, "parsed", max_columns=1004)


def test_extra_upload_keys_keep_values_when_colliding_with_internal_columns(
    spark, lake
):
    record = {"record": 'a "quoted"\nline', "position": 7, "Merchant_ID": True, "": 1.5}
    stored = uploads.union_merchant_uploads(
        make_raw_table(spark, "landing_files", [(UPLOAD_PATH, json.dumps([record]))]),
        lake,
    )
    assert collect_sorted_tuples(
        stored.rows, "position", "record", "position_2", "Merchant_ID_2", "_2"
    ) == [(0, *record.values())]


def test_parses_json_with_21_million_character_string(spark):
    document = concat(
        lit('{"note": "'), repeat(lit("x"), expr("int(id)") + 21_000_000), lit('"}')
    )
    parsed_df = parse_documents(
        spark.range(1).select(document.alias("doc")), {"note": "string"}
    )
    assert collect_sorted_tuples(parsed_df.select("parsed", length("note"))) == [
        (True, 21_000_000)
    ]
    upload_df = spark.range(1).select(
        lit(UPLOAD_PATH), concat(lit("[{}, "), document, lit("]"))
    )
    assert collect_sorted_tuples(
        inspect_uploads(upload_df.toDF("file_path", "file_text")), "state"
    ) == [("ok",)]


def test_undeclared_sample_collections_round_trip(spark, data_dir):
    rows = collect_sorted_tuples(read_table(spark, data_dir, "collection_docs"))
    assert collect_sorted_tuples(
        documents.snapshot_undeclared_collections(spark, data_dir)
    ) == expected_leaves(rows)


def test_edge_case_keys_types_and_collection_names_round_trip(spark, tmp_path):
    docs = [
        (
            "a",
            '{"seq": 1, "City": "x", "city": 2, "": true, "a/~.`b": [[1, {"c": null, "d": "\\u00e9"}], []]}',
        ),
        (
            "a",
            '{"seq": 9223372036854775807, "city": 2.0, "big": 9223372036854775808, "mixed": "1", "none": null}',
        ),
        ("a", '{"mixed": {"deep": [false]}, "big": 1, "e": 1e2}'),
        ("../b", '{"city": [1]}'),
        ("../b", "[1]"),
        ("_empty", "{"),
    ]
    rows = [(seq, *doc) for seq, doc in enumerate(docs)]
    raw_dir = write_raw_tables(tmp_path, {"collection_docs": rows})
    assert collect_sorted_tuples(
        documents.snapshot_undeclared_collections(spark, raw_dir)
    ) == expected_leaves(rows)
    empty_raw_dir = write_raw_tables(tmp_path / "nothing", {"collection_docs": []})
    assert documents.snapshot_undeclared_collections(spark, empty_raw_dir).count() == 0
