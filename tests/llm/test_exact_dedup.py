"""Test exact deduplication against a pure-Python group-by."""

import re
from collections import defaultdict
from hashlib import sha256

from marmita.llm import queries, queries_sql
from marmita.llm.exact_dedup import drop_duplicates, find_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_agrees_with_sql,
    documents,
    fail_on_first_attempt,
    in_order,
    generate_text,
    rank,
)
from tests.support import settings, collect_sorted_tuples


def brute_force_exact_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return in_order(
        (
            doc_id,
            min(ids, key=rank),
            len(ids),
            i == 0,
            sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, ids in groups.items()
        for i, doc_id in enumerate(sorted(ids, key=rank))
    )


def test_sample_documents_match_reference_sql(spark, data_dir):
    assert_agrees_with_sql(
        queries.exact_copies(spark, data_dir), data_dir, queries_sql.EXACT_DUPLICATES
    )


def test_handles_edge_cases_and_task_retries(spark):
    assert collect_sorted_tuples(
        find_duplicates(fail_on_first_attempt(documents(spark, EDGE_CASE_DOCUMENTS)))
    ) == brute_force_exact_dedup(EDGE_CASE_DOCUMENTS)


def test_handles_shared_prefixes_and_groups_spanning_partitions_and_batches(
    spark, as_if_large
):
    prefix = generate_text(0, 30)
    rows = [(i * 37 % 401, prefix + ("" if i % 2 else str(i % 14))) for i in range(400)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_tuples(
            find_duplicates(documents(spark, rows))
        ) == brute_force_exact_dedup(rows)


def test_drop_duplicates_keeps_one_unmodified_row_per_group(spark):
    docs_df = documents(
        spark,
        [
            (3, "a  b"),
            (3, "a  b"),
            (4, "a\nb"),
            (None, "c"),
            (5, None),
            (6, ""),
            (7, " a b"),
        ],
    )
    deduped_df = drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "id") == [
        (doc_id, text, "extra")
        for doc_id, text in [(None, "c"), (3, "a  b"), (5, None), (7, " a b")]
    ]


def test_handles_empty_input(spark):
    assert (
        find_duplicates(documents(spark, [])).count()
        == drop_duplicates(documents(spark, [])).count()
        == 0
    )
