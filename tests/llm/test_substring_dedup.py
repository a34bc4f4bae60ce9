"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
import re
from hashlib import sha256

import pytest

from marmita.llm import queries
from marmita.llm.corpus import keyed_texts, read_corpus_table
from marmita.llm.stretches import route_chunks
from marmita.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    mutate_text,
    fail_on_first_attempt,
    in_order,
    generate_text,
    rank,
)
from tests.support import collect_sorted_tuples


def brute_force_substring_dedup(rows, length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(texts, key=lambda row: rank(row[0])):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_doc_by_window[text[start : start + length]] != doc_id:
                duplicate_mask[start : start + length] = b"x" * length
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                remaining,
            )
        )
    return in_order(results)


def test_sample_documents_match_brute_force(spark, data_dir):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force_substring_dedup(
            collect_sorted_tuples(
                read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
            ),
            50,
        )
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, data_dir)) == expected


def test_handles_edge_cases_min_length_boundary_and_task_retries(spark):
    passage = generate_text(30, 40)
    length_boundary_rows = [
        (20, passage),
        (21, f"<{passage[:49]}>"),
        (22, f"<{passage[60:110]}>"),
    ]
    cross_document_rows = [(30, "p" * 30), (31, "q" * 30), (32, "p" * 30 + "q" * 30)]
    rows = EDGE_CASE_DOCUMENTS + length_boundary_rows + cross_document_rows
    assert collect_sorted_tuples(
        find_duplicate_spans(fail_on_first_attempt(documents(spark, rows)))
    ) == brute_force_substring_dedup(rows, 50)


@pytest.mark.parametrize(("length", "copies_per_route"), [(1, 3), (9, 2), (14, 1000)])
def test_small_alphabet_matches_brute_force_with_and_without_salting(
    spark, as_if_large, length, copies_per_route
):
    rng = random.Random(length)
    rows = [
        (rng.randrange(150), "".join(rng.choices("aaab\0", k=rng.randrange(90))))
        for _ in range(200)
    ]
    assert collect_sorted_tuples(
        find_duplicate_spans(documents(spark, rows), length, copies_per_route)
    ) == brute_force_substring_dedup(rows, length)


def test_routing_salts_hot_passages_and_skips_unique_text(spark):
    passage = generate_text(0, 60)
    rows = [
        (
            seed,
            f"{generate_text(seed, 5)} {mutate_text(passage, seed, 1)} {generate_text(-seed, 5)}",
        )
        for seed in range(1, 300)
    ]
    rows.append((0, generate_text(999, 500)))
    docs_df = documents(spark, rows)
    chunks = collect_sorted_tuples(
        route_chunks(keyed_texts(docs_df), 50, copies_per_route=16), "route", "id"
    )
    routes = [route for route, _ in set(chunks)]
    assert max(map(routes.count, set(routes))) < 100
    assert 0 not in {doc_id for _, doc_id in chunks}
    assert collect_sorted_tuples(
        find_duplicate_spans(docs_df, copies_per_route=16)
    ) == brute_force_substring_dedup(rows, 50)


def test_removal_preserves_multibyte_characters_and_other_columns_and_drops_emptied_rows(
    spark,
):
    # The first two texts start and end with different characters that share a UTF-8 byte.
    docs_df = documents(
        spark,
        [(1, "é-shared-ä"), (2, "©-shared-ö"), (3, "-shared-"), (4, None), (5, "")],
    )
    deduped_df = remove_duplicate_spans(docs_df, min_length=8)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "spans") == [
        (doc_id, text, "extra")
        for doc_id, text in [(1, "é-shared-ä"), (2, "©ö"), (4, None), (5, "")]
    ]


def test_empty_table_returns_no_rows(spark):
    assert find_duplicate_spans(documents(spark, [])).count() == 0
