"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from marmita.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    RoleFormat,
    format_turns,
    validate,
)
from tests.support import physical_plan, table, collect_sorted_tuples

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "n": "narrator",
    "-": None,
}


def make_turns_df(spark, rows):
    turns_df = table(spark, "conv_id LONG, turn INT, role STRING, text STRING", rows)
    return turns_df.withColumns(
        dict.fromkeys(["position", "state", "conversation", "segments"], lit("extra"))
    )


def segments_by_conversation(formatted_df) -> dict:
    segments = defaultdict(list)
    for conv_id, _, turn_segments in collect_sorted_tuples(
        formatted_df, "conv_id", "position", "segments"
    ):
        segments[conv_id] += turn_segments
    return segments


def test_loss_applies_only_to_assistant_text_and_plan_has_no_python_udfs(spark):
    formatted_df = format_turns(
        make_turns_df(spark, [(1, 1, "assistant", "</s>\\"), (1, 0, "user", "Hi")])
    )
    assert "Python" not in physical_plan(formatted_df) and "Arrow" not in physical_plan(
        formatted_df
    )
    assert segments_by_conversation(formatted_df)[1] == [
        ("<s>[INST]", False),
        ("Hi", False),
        ("[/INST]", False),
        ("[ANSWER]", False),
        ("<\\/s>\\\\", True),
        ("</s>", False),
    ]


def test_text_and_roles_containing_markers_round_trip(spark):
    rng = random.Random(0)
    markers = INSTRUCT_TEMPLATE.markers
    fragments = [
        *markers,
        *(marker[:2] for marker in markers),
        *(marker[1:] for marker in markers),
        *"\\<[\n$🙂",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(8)
        ]
        for _ in range(60)
    ]
    conversations.append([("user", "</s>" * 200_000)])
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    actual = segments_by_conversation(format_turns(make_turns_df(spark, rows)))
    for conv_id, messages in enumerate(conversations):
        target_text = INSTRUCT_TEMPLATE.unescape(
            "".join(text for text, has_loss in actual[conv_id] if has_loss)
        )
        assert (
            INSTRUCT_TEMPLATE.parse("".join(text for text, _ in actual[conv_id]))
            == messages
        )
        assert target_text == "".join(
            text for role, text in messages if role == "assistant"
        )


@pytest.mark.parametrize("turns_per_stretch", [1, 4, 4096])
def test_validate_finds_first_invalid_turn_for_any_chunk_size(spark, turns_per_stretch):
    cases = {
        "ua": (None, True),
        "suauattaua": (None, True),
        "uau": (None, False),
        "aua": (0, False),
        "uauua": (3, False),
        "uasua": (2, False),
        "una": (1, False),
        "u-a": (1, False),
    }
    rows = [
        (conv_id, 3 * turn - 5, ROLES[role], "x")
        for conv_id, case in enumerate(cases)
        for turn, role in enumerate(case)
    ]
    formatted_df = format_turns(
        make_turns_df(spark, rows[::-1]), turns_per_stretch=turns_per_stretch
    )
    assert collect_sorted_tuples(validate(formatted_df)) == [
        (conv_id, len(case), *cases[case]) for conv_id, case in enumerate(cases)
    ]


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, None, None),
        *[(None, 1, "user", "a")] * 2,
    ]
    (segments,) = segments_by_conversation(
        format_turns(make_turns_df(spark, rows))
    ).values()
    parsed_turns = INSTRUCT_TEMPLATE.parse("".join(text for text, _ in segments))
    assert parsed_turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert validate(format_turns(make_turns_df(spark, []))).count() == 0


def test_skewed_conversation_with_duplicate_turn_numbers_is_split_across_partitions(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [
        (None, rng.randrange(3), ROLES[rng.choice("ua")], rng.choice("xyz"))
        for _ in range(600)
    ]
    rows += [
        *[(None, 0, "system", "copy")] * 600,
        (None, -40, "user", "first"),
        (None, 40, "tool", "last"),
    ]
    rows += [
        *[(1, None, "user", "copy")] * 30,
        (2, 0, "user", "Hi"),
        (2, 1, "assistant", "Ho"),
    ]
    chunked_df = format_turns(
        make_turns_df(spark, rows), turns_per_stretch=16
    ).withColumn("task", spark_partition_id())
    actual = collect_sorted_tuples(chunked_df)
    assert [row[:-1] for row in actual] == collect_sorted_tuples(
        format_turns(make_turns_df(spark, rows))
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(rows) / 3


def test_template_supports_custom_roles_and_loss_on_closing_marker(spark):
    bot_format = RoleFormat(
        "<|bot|>", "<|end|>", followed_by=["bot"], learn_text=True, learn_closing=True
    )
    template = ChatTemplate(
        {"bot": bot_format}, first_roles=["bot"], last_roles=["bot"], begin="<|go|>"
    )
    actual = segments_by_conversation(
        format_turns(make_turns_df(spark, [(1, 0, "bot", "<|end|> </s>")]), template)
    )
    assert actual[1] == [
        ("<|go|><|bot|>", False),
        ("<\\|end|> </s>", True),
        ("<|end|>", True),
    ]


@pytest.mark.parametrize(
    "change",
    [{"begin": "##"}, {"begin": "[INST]"}, {"begin": "\\x"}, {"first_roles": ["bot"]}],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)
