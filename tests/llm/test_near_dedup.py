"""Test near-duplicate detection against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from marmita.llm import queries, queries_sql
from marmita.llm.hamming_join import MatchVerifier, HammingIndex
from marmita.llm.hashing import mix_hash
from marmita.llm.near_dedup import remove_near_duplicates, find_near_duplicates
from marmita.llm.signatures import SignatureScheme
from marmita.workspace import IntermediateTables
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_agrees_with_sql,
    documents,
    mutate_text,
    in_order,
    generate_text,
)
from tests.support import table, collect_sorted_tuples


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def brute_force_near_dedup(rows, shingle_size: int) -> list[tuple]:
    def extract_shingles(text) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = combinations(candidates, 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left & right and 5 * len(left & right) >= 4 * len(left | right)
    ]
    roots = find_connected_components([doc_id for doc_id, _ in shingle_sets], edges)
    return in_order(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def test_sample_documents_match_reference_sql(spark, data_dir):
    assert_agrees_with_sql(
        queries.near_copies(spark, data_dir), data_dir, queries_sql.NEAR_DUPLICATES
    )


def test_handles_edge_cases_transitive_matches_and_large_cluster_near_threshold(
    spark, as_if_large
):
    original = generate_text(20, 100)
    words = [f"n{i}" for i in range(400)]
    cluster = [
        (100 + seed, mutate_text(original, seed, seed % 9)) for seed in range(150)
    ]
    chain = [
        (900 - step, " ".join(words[8 * step : 8 * step + 100])) for step in range(25)
    ]
    at_threshold = [(20, "a b c d e f"), (21, "A b c d e"), (22, "b c d e")]
    rows = EDGE_CASE_DOCUMENTS + cluster + chain + at_threshold
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows), shingle_words=2)
    ) == brute_force_near_dedup(rows, 2)


def test_remove_near_duplicates_keeps_lowest_id_per_cluster_and_empty_documents(spark):
    text = generate_text(0, 200)
    docs_df = documents(
        spark,
        [
            (5, text),
            (2, mutate_text(text, 1, 2)),
            (3, mutate_text(text, 2, 30)),
            (7, None),
            (8, ""),
            (8, ""),
        ],
    )
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "group") == [
        (2, "extra"),
        (3, "extra"),
        (7, "extra"),
        (8, "extra"),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_small_tiles_connect_all_matches_within_hamming_distance(spark):
    scheme = SignatureScheme(chunks=2, chunk_length=4)
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2, (90, scheme.length), np.uint8)
    groups = {doc_id: 0 for doc_id in range(1, 40)}
    rows = [
        (doc_id, signature.tobytes(), 1, bytes([doc_id]))
        for doc_id, signature in enumerate(signatures)
    ]
    signatures_df = table(
        spark, "id LONG, signature BINARY, size LONG, text BINARY", rows
    )
    with IntermediateTables(spark, "test") as intermediates:
        index = HammingIndex(signatures_df.drop("text"), scheme, intermediates)
        groups_df = table(spark, "id LONG, group LONG", groups.items())
        verifier = MatchVerifier(ord, lambda a, b: (a + b) % 89 == 0)
        actual_edges = collect_sorted_tuples(
            index.links_across(
                groups_df, signatures_df.select("id", "text"), verifier, tile_side=4
            )
        )
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if (signatures[a] != signatures[b]).sum() <= 3
    ]
    expected_edges = [pair for pair in candidate_pairs if sum(pair) % 89 == 0]
    assert len(expected_edges) > 10
    actual, expected = (
        find_connected_components(range(90), [*groups.items(), *edges])
        for edges in (actual_edges, expected_edges)
    )
    assert actual == expected


@pytest.mark.parametrize(
    "scheme",
    [SignatureScheme.for_similarity(0.8, 1e-4), SignatureScheme(5, 8, chunk_errors=2)],
)
def test_signatures_at_max_distance_always_share_a_join_key(scheme):
    rng = np.random.default_rng(1)
    signatures = rng.integers(0, 256, (500, scheme.length), np.uint8)
    mutated_signatures = signatures.copy()
    round_robin_indices = np.arange(scheme.length).reshape(scheme.chunks, -1).T.ravel()
    for i, signature in enumerate(mutated_signatures):
        signature[
            (rng.permutation(scheme.length) if i else round_robin_indices)[
                : scheme.max_distance
            ]
        ] ^= 1
    assert (
        (scheme.keys(signatures) == scheme.keys(mutated_signatures)).any(axis=1).all()
    )


def test_signature_distances_follow_binomial_distribution_assumed_by_miss_rate():
    scheme = SignatureScheme.for_similarity(0.8, 1e-4)
    distances = []
    for trial in range(1000):
        shingles = mix_hash(np.arange(100) + 100 * trial)
        left, right = scheme.sign(shingles[:90]), scheme.sign(shingles[10:])
        distances.append(sum(a != b for a, b in zip(left, right, strict=True)))
    assert np.mean(distances) == pytest.approx(0.2 * scheme.length, rel=0.03)
    assert np.var(distances) == pytest.approx(0.16 * scheme.length, rel=0.2)
