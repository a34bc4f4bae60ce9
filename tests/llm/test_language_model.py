"""Test the Kneser-Ney model against a dictionary-based implementation of the textbook recursion."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyarrow import fs

from marmita.llm import hash_arrays, queries
from marmita.llm.kneser_ney import train
from marmita.llm.language_model import LanguageModel
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    fail_on_first_attempt,
    in_order,
)
from tests.support import collect_sorted_tuples

COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def compute_discounts(counts: Counter) -> list[float]:
    count_of_counts = Counter(counts.values())
    if all(count_of_counts[count] for count in (1, 2, 3, 4)):
        base_discount = count_of_counts[1] / (
            count_of_counts[1] + 2 * count_of_counts[2]
        )
        discounts = [
            count
            - (count + 1)
            * base_discount
            * count_of_counts[count + 1]
            / count_of_counts[count]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return [0, *discounts]
    return [0, 0.5, 1, 1.5]


def brute_force_scores(train_docs, eval_docs, order: int) -> list:
    word_counts = Counter(word for _, text in train_docs for (word,) in ngrams(text, 1))
    counts = {
        order: Counter(ngram for _, text in train_docs for ngram in ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {length: compute_discounts(counts[length]) for length in counts}
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for length in counts:
        for ngram, count in counts[length].items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[length][min(count, 3)]

    def compute_probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(word_counts) + 1)
        context = ngram[:-1]
        count = counts[len(ngram)][ngram]
        backoff_prob = compute_probability(ngram[1:])
        discounted_count = count - discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + backoff_mass[context] * backoff_prob)
            / context_totals[context]
            if context_totals[context]
            else backoff_prob
        )

    base_total = word_counts.total() + 0.1 * (len(word_counts) + 1)
    results = []
    for doc_id, text in eval_docs:
        frequencies = [word_counts[word] for (word,) in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 0.1) / base_total) for count in frequencies
        )
        score = sum(
            math.log10(compute_probability(ngram)) for ngram in ngrams(text, order)
        )
        results.append(
            (doc_id, len(frequencies), sum(map(bool, frequencies)), base_score, score)
        )
    return [
        (*row[:3], *(pytest.approx(score, rel=1e-9) for score in row[3:]))
        for row in in_order(results)
    ]


def generate_skewed_documents(seed: int, num_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = (
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(80)))
        for _ in range(num_docs)
    )
    return list(enumerate(texts, 1000 * seed))


def test_model_outperforms_baseline_on_held_out_documents(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir).toPandas()
    held_out = scores[scores.held_out]
    training = scores[~scores.held_out]
    assert held_out.score.sum() > 0.9 * held_out.base_score.sum()
    assert (training.n_known == training.n_tokens).all() and (
        held_out.n_known < held_out.n_tokens
    ).any()
    assert set(scores.train_tokens) == {training.n_tokens.sum()}


@pytest.mark.parametrize(
    ("order", "tokens_per_pass"), [(1, 50_000), (2, 10**9), (3, 30_000), (4, 10**9)]
)
def test_edge_case_scores_match_reference_across_orders_and_pass_sizes(
    spark, order, tokens_per_pass
):
    train_docs = EDGE_CASE_DOCUMENTS + generate_skewed_documents(1, 200)
    eval_docs = train_docs + generate_skewed_documents(2, 50)
    model = train(documents(spark, train_docs), order, tokens_per_pass=tokens_per_pass)
    assert collect_sorted_tuples(
        model.score(documents(spark, eval_docs)), *COLUMNS
    ) == brute_force_scores(train_docs, eval_docs, order)


def test_saved_model_over_mmap_limit_matches_reference_after_task_retries(
    spark, tmp_path
):
    train_docs = generate_skewed_documents(1, 200)
    eval_docs = EDGE_CASE_DOCUMENTS + generate_skewed_documents(2, 50)
    model_dir = f"{tmp_path}/a model"
    train(
        fail_on_first_attempt(documents(spark, train_docs)),
        folder=model_dir,
        tokens_per_pass=5000,
        tokens_per_shard=150,
    )
    scores_df = LanguageModel.load(spark, model_dir).score(
        documents(spark, eval_docs), max_mapped_bytes=0
    )
    assert collect_sorted_tuples(scores_df, *COLUMNS) == brute_force_scores(
        train_docs, eval_docs, 3
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = train(documents(spark, []))
    assert collect_sorted_tuples(
        model.score(documents(spark, [(1, "a b"), (2, None)]))
    ) == [(1, 3, 0, 0, 0, 1), (2, 1, 0, 0, 0, 1)]
    assert model.score(documents(spark, [])).count() == 0


def test_remote_shard_is_downloaded_before_memory_mapping(spark, tmp_path, monkeypatch):
    vocabulary = train(documents(spark, [(1, "")]), order=1).vocabulary
    shard_id = vocabulary.sizes.index(1)
    remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
    path = f"{vocabulary.folder.removeprefix('file:/')}/{shard_id}.arrow"
    monkeypatch.setattr(hash_arrays, "_locate", lambda *_: (remote_fs, path))
    monkeypatch.setattr(
        hash_arrays.SparkFiles, "getRootDirectory", lambda: str(tmp_path)
    )
    assert len(hash_arrays.map_shard(vocabulary.folder, shard_id).codes) == 1
    assert len(list(tmp_path.iterdir())) == 1
