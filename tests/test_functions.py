"""Tests for column expressions. All tax IDs and malformed JSON strings are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from urllib.parse import quote

import pytest
from pyspark.sql.functions import array, array_size, col, isnotnull, lit, parse_json

from marmita.functions import json_values, times
from marmita.functions.business_calendar import business_bucket, is_black_friday
from marmita.functions.columns import sql_string
from marmita.functions.numbers import sum_cents, to_cents
from marmita.functions.text import percent_encode, render, user_name
from marmita.functions.tiers import Tiers, is_above
from tests.support import evaluate, physical_plan, table


def assert_expression_results(spark, data_type: str, expression, cases: dict) -> None:
    assert evaluate(spark, data_type, cases, expression) == list(cases.values())


def test_parse_timestamp_accepts_only_one_format(spark):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 00:00:00.5": datetime(1, 1, 1, microsecond=500_000),
        "9999-12-31 23:59:59.999999": datetime.max,
    }
    invalid = [
        "2023-02-29 10:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01 10:00:00.",
        "2024-01-01 10:00:00.1234567",
        "2024-01-01 10:00:00\n",
        "2024-1-1 10:00:00",
        "2024-01-01",
        None,
    ]
    assert_expression_results(
        spark, "STRING", times.parse_timestamp("x"), valid | dict.fromkeys(invalid)
    )


def test_parse_clock_time_converts_to_24_hour_format(spark):
    cases = {
        "10:00 PM": "22:00:00",
        "12:00 AM": "00:00:00",
        "12:30 PM": "12:30:00",
        "00:30 AM": None,
        "bad": None,
    }
    assert_expression_results(spark, "STRING", times.parse_clock_time("x"), cases)


def test_format_timestamp_truncates_fractional_seconds(spark):
    cases = {
        datetime(2024, 1, 1, 10, 0, 10, 999_999): "2024-01-01 10:00:10.999",
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00.000",
    }
    assert_expression_results(
        spark, "TIMESTAMP_NTZ", times.format_timestamp("x", 3), cases
    )


def test_unix_millis_round_trip(spark):
    cases = {
        -1001: -1001,
        0: 0,
        1_710_037_800_120: 1_710_037_800_120,
        2**63 - 1: None,
        -(2**63): None,
    }
    assert_expression_results(
        spark, "BIGINT", times.to_unix_millis(times.from_unix_millis(col("x"))), cases
    )


def test_black_friday_is_the_last_friday_of_november(spark):
    days = [date(2015, 1, 1) + timedelta(days=n) for n in range(366 * 12)]
    expected = [
        day.month == 11 and day.weekday() == 4 and (day + timedelta(days=7)).month == 12
        for day in days
    ]
    assert evaluate(spark, "DATE", days, is_black_friday("x")) == expected


def test_business_buckets_have_no_gaps_or_overlaps(spark):
    timestamps = [
        datetime(2024, 11, 28, 9) + timedelta(minutes=30 * n) for n in range(144)
    ]
    buckets = evaluate(spark, "TIMESTAMP_NTZ", timestamps, array(*business_bucket("x")))
    assert all(
        start <= timestamp < end for timestamp, (start, end) in zip(timestamps, buckets)
    )
    hours = [
        (end - start) // timedelta(hours=1)
        for start, end in sorted(set(map(tuple, buckets)))
    ]
    assert hours == [24] + [1] * 15 + [9, 24]


def test_to_cents_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {
        0.125: 13,
        -0.125: -13,
        19.99: 1999,
        2.0**63 / 100: None,
        math.nan: None,
        -math.inf: None,
        None: None,
    }
    assert_expression_results(spark, "DOUBLE", to_cents("x"), cases)


@pytest.mark.parametrize(
    ("cents", "total"), [([None], 0), ([5, None, -7], -2), ([2**62, 2**62], None)]
)
def test_sum_cents(spark, cents, total):
    assert table(spark, "x BIGINT", zip(cents)).agg(sum_cents("x")).first()[0] == total


def test_value_equal_to_threshold_gets_lower_tier(spark):
    tiers = Tiers({"medium": 40, "high": 72}, lowest="low")
    cases = {
        40.0: "low",
        40.01: "medium",
        72.0: "medium",
        72.01: "high",
        math.nan: None,
        None: None,
    }
    assert_expression_results(spark, "DOUBLE", tiers.label("x"), cases)
    assert_expression_results(
        spark,
        "DOUBLE",
        is_above("x", 72),
        {72.0: False, 72.01: True, math.nan: False, None: False},
    )


def test_percent_encoding_follows_rfc_3986(spark):
    texts = ["".join(map(chr, range(1, 128))), "moeda nova+é😀", "%7E", ""]
    assert_expression_results(
        spark,
        "STRING",
        percent_encode("x"),
        {text: quote(text, safe="") for text in texts},
    )


def test_render_propagates_null(spark):
    assert_expression_results(
        spark,
        "STRING",
        render("{{{x}}} {mark}", mark=lit("!")),
        {"a": "{a} !", None: None},
    )


def test_sql_string_escapes_special_characters(spark):
    text = "it's a \\ and a \\n, ${spark.app.name}, \n and 😀"
    assert spark.range(1).selectExpr(sql_string(text)).first()[0] == text


def test_json_must_be_exactly_one_value(spark):
    valid = ["{}", ' {"a": [1]}\n', "1", '"text"', "null"]
    invalid = [
        None,
        "",
        "{} x",
        "{}{}",
        "1,2",
        "1],[2",
        '{"a": 1',
        "{'a': 1}",
        "NaN",
        "[1,]",
        '"a\tb"',
    ]
    parsed_df = json_values.with_json(
        table(spark, "text STRING", zip(valid + invalid)), "value", "text", "variant"
    )
    assert {row.text for row in parsed_df.dropna().select("text").collect()} == set(
        valid
    )
    assert parsed_df.count() == len(valid + invalid)


def test_json_array_must_span_entire_input(spark):
    sizes = {"[]": 0, ' [{"a": 1}, 2, null]\n': 3, "[[]]": 1}
    invalid = [
        None,
        "",
        '""',
        "null",
        "{}",
        "7",
        "[] x",
        "[],[]",
        "[]]",
        "[{}",
        "[{},]",
        "[{'a': 1}]",
        "[NaN]",
        "[01]",
    ]
    parsed_df = json_values.with_json_array(
        table(spark, "text STRING", zip([*sizes, *invalid])), "value", "text"
    )
    assert dict(
        parsed_df.select("text", array_size("value")).collect()
    ) == sizes | dict.fromkeys(invalid)


def test_fuzzed_json_validation_matches_python_parser(spark):
    rng = random.Random(1)
    valid_json = '[{"a": [1, -2.5e3, null], "b": "x\\n"}, {"cde": {"f": true}}]'

    def mutate(text: str) -> str:
        offset = rng.randrange(len(text) + 1)
        return (
            text[:offset]
            + rng.choice(["", *'[]{},:"\\ \n\t\f\0.0+e/'])
            + text[offset + rng.choice([0, 1, 9]) :]
        )

    def validate_with_python(text: str) -> tuple[bool, bool]:
        try:
            return True, isinstance(json.loads(text), list)
        except ValueError:
            return False, False

    texts = {
        mutate(rng.choice([valid_json, mutate(valid_json)])) for _ in range(20_000)
    }
    df = json_values.with_json(
        table(spark, "text STRING", zip(texts)), "value", "text", "variant"
    )
    df = json_values.with_json_array(df, "elements", "text")
    results = df.select("text", isnotnull("value"), isnotnull("elements")).collect()
    assert [
        row.text for row in results if row[1:] != validate_with_python(row.text)
    ] == []


@pytest.mark.parametrize(
    ("data_type", "accepted"),
    [
        ("string", {'"7"': "7", '"true"': "true"}),
        ("bigint", {"7": 7}),
        ("double", {"7": 7.0, "7.0": 7.0, "1e2": 100.0, "99999999999999999999": 1e20}),
        ("boolean", {"true": True}),
        ("array<bigint>", {"[1]": [1], "[]": []}),
    ],
)
def test_variant_as_type_returns_null_on_type_mismatch(spark, data_type, accepted):
    texts = [
        '"7"',
        '"true"',
        "7",
        "7.0",
        "1e2",
        "99999999999999999999",
        "true",
        "null",
        "[1]",
        "[]",
        '["1"]',
        "{}",
    ]
    assert_expression_results(
        spark,
        "STRING",
        json_values.variant_as_type(parse_json("x"), data_type),
        dict.fromkeys(texts) | accepted,
    )


def test_filter_does_not_reparse_json(spark):
    parsed_df = json_values.with_json(
        spark.range(3).selectExpr("string(id) AS text"), "value", "text"
    )
    field = json_values.variant_as_type(col("value.a"), "bigint")
    assert (
        physical_plan(parsed_df.filter(field > 1).select(field)).count("from_json(")
        == 1
    )


def test_json_records_preserve_nested_nulls(spark):
    schema = "id INT, `a.b` STRING, s STRUCT<x: DOUBLE, t: STRUCT<y: FLOAT>>, l ARRAY<DOUBLE>, m MAP<STRING, DOUBLE>"
    row = (
        1,
        'Café "\\\n',
        {"x": math.nan, "t": None},
        [1.5, math.inf, None],
        [("k", -math.inf)],
    )
    record = (
        json_values.to_json_records(table(spark, schema, [row]), beside=["id"])
        .first()
        .record
    )
    assert "\n" not in record
    assert json.loads(record) == {
        "a.b": row[1],
        "s": {"x": None, "t": None},
        "l": [1.5, None, None],
        "m": {"k": None},
    }


def test_user_names_are_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        names = spark.range(1).select(user_name(lit("IÇA"), lit("LIMÃO")).alias("name"))
        assert (names.first().name, names.dtypes) == ("iça.limão", [("name", "string")])
    finally:
        locale_class.setDefault(original_locale)
