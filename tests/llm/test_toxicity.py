"""Tests for the toxicity classifier on held-out rows. ``grumblewort`` is a synthetic toxic term."""

import pytest

from marmita.llm import queries
from marmita.llm.corpus import read_corpus_table
from marmita.llm.toxicity import ToxicityModel, train
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import table, collect_sorted_tuples

LABEL_SCHEMA = "doc_id LONG, toxic INT"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (seed, generate_text(seed, 20) + (" Grumblewort!" if seed % 4 == 0 else ""))
        for seed in range(100, 400)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed, _ in rows]
    edge_case_labels = [
        (100, 0),
        (101, None),
        (None, 1),
        (5000, 1),
        (1, 0),
        (2, 0),
        (6, 0),
        (6, 0),
    ]
    return train(
        documents(spark, rows + EDGE_CASE_DOCUMENTS),
        table(spark, LABEL_SCHEMA, labels + edge_case_labels),
        max_examples=250,
    )


def test_most_held_out_documents_are_classified_correctly(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = collect_sorted_tuples(scores_df.filter("held_out"), "toxic", "predicted")
    assert held_out.count((1, 1)) > held_out.count((1, 0))
    assert held_out.count((0, 1)) <= 0.02 * len(held_out)


def test_detects_toxic_term_anywhere_in_long_text_without_flagging_edge_cases(
    spark, model
):
    toxic_rows = [
        (20, "GRUMBLEWORT"),
        (21, "z" * 262_140 + " grumblewort!"),
        (22, "z " * 400_000 + "grumblewort!"),
    ]
    scores = collect_sorted_tuples(
        model.score(documents(spark, EDGE_CASE_DOCUMENTS + toxic_rows))
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS + toxic_rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scores
    )
    assert [doc_id for doc_id, _, predicted in scores if predicted] == [20, 21, 22]


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    docs_df = documents(
        spark, [(1, "you grumblewort!"), (2, "hello"), (2, "hello"), (3, None)]
    )
    assert (
        collect_sorted_tuples(model.drop_toxic(docs_df))
        == collect_sorted_tuples(docs_df)[1:]
    )
    assert model.score(documents(spark, [])).count() == 0


def test_learns_from_small_training_set(spark):
    rows = [
        (seed, generate_text(seed, 3) + (" grumblewort" if seed < 3 else ""))
        for seed in range(8)
    ]
    classifier = train(
        documents(spark, rows),
        table(spark, LABEL_SCHEMA, [(seed, int(seed < 3)) for seed, _ in rows]),
    )
    test_df = documents(spark, [(1, "you grumblewort"), (2, "hello")])
    assert collect_sorted_tuples(classifier.score(test_df), "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
    ]


def test_training_without_ngrams_falls_back_to_class_prior(spark):
    docs_df = documents(spark, [(1, None), (2, ""), (3, "")])
    scores_df = train(
        docs_df, table(spark, LABEL_SCHEMA, [(1, 1), (2, 0), (3, 0)])
    ).score(docs_df)
    assert [
        score for (score,) in collect_sorted_tuples(scores_df, "score")
    ] == pytest.approx([1.5 / 4.5] * 3)


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs_df = documents(spark, [(1, "one"), (2, None), (3, "three")])
    scores_df = train(docs_df, table(spark, LABEL_SCHEMA, labels)).score(docs_df)
    assert [
        row[1] for row in set(collect_sorted_tuples(scores_df, "score", "predicted"))
    ] == [predicted]
