"""Test fingerprint sensitivity to edits, and check edit distance against a dynamic programming reference."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit

from marmita.llm.fingerprints import edit_distance, fingerprint, fingerprint_similarity
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, mutate_text, generate_text
from tests.support import evaluate, table, collect_sorted_tuples


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = table(
        spark,
        "number INT, one STRING, other STRING",
        ((i, *pair) for i, pair in enumerate(pairs)),
    )
    return [
        row[1]
        for row in collect_sorted_tuples(
            pairs_df.select(
                "number",
                fingerprint_similarity(fingerprint("one"), fingerprint("other")),
            )
        )
    ]


def test_edge_case_fingerprints_are_short_and_match_iff_texts_are_equal(spark):
    fingerprints = collect_sorted_tuples(
        documents(spark, EDGE_CASE_DOCUMENTS).select(
            coalesce("text", lit("")), fingerprint("text")
        )
    )
    assert len(fingerprints) == len(EDGE_CASE_DOCUMENTS)
    assert (
        len(set(fingerprints))
        == len(dict(fingerprints))
        == len(set(dict(fingerprints).values()))
    )
    assert (
        dict(fingerprints)[""] == "3::"
        and max(len(digest) for _, digest in fingerprints) < 110
    )
    assert documents(spark, []).select(fingerprint("text")).count() == 0


def test_similarity_reflects_text_overlap(spark):
    texts = [generate_text(seed, 200 * seed) for seed in range(1, 21)]
    transforms = [
        lambda text: text,
        lambda text: mutate_text(text, 0, 2),
        lambda text: "A new first line.\n" + text,
        lambda text: text[: len(text) // 2]
        + generate_text(len(text), len(text))[: len(text) // 2],
        lambda text: generate_text(len(text), len(text))[: len(text)],
    ]
    scores = compute_similarities(
        spark, [(text, transform(text)) for transform in transforms for text in texts]
    )
    identical, edited, shifted, half_replaced, unrelated = (
        scores[i : i + len(texts)] for i in range(0, len(scores), len(texts))
    )
    assert set(identical) == {1} and set(unrelated) == {0}
    assert min(edited + shifted) > 0.8
    assert 0.2 < min(half_replaced) and max(half_replaced) < 0.85


def test_detects_edit_at_end_of_long_text(spark):
    text = generate_text(0, 100_000)
    assert 0.9 < compute_similarities(spark, [(text, text[:-1] + "?")])[0] < 1


def test_similarity_requires_compatible_block_sizes_and_is_null_for_malformed_input(
    spark,
):
    candidates = [
        "6:abcdefgh:ABCD",
        "12:ABCDEFGH:xy",
        "3:zz:abcdefgh",
        "24:abcdefgh:ABCD",
        "6:abcXefgX:",
        "6:a",
        "",
        None,
    ]
    scores = evaluate(
        spark, "STRING", candidates, fingerprint_similarity(lit("6:abcdefgh:ABCD"), "x")
    )
    assert scores == [1, 1 - 4 / 12, 1, 0, 0, None, None, None]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_bit_parallel_edit_distance_matches_dynamic_programming(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                prev_row[i]
                if left_char == right_char
                else 1 + min(prev_row[i + 1], row[i])
            )
    assert edit_distance(left, right) == row[-1]
