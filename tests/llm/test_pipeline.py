"""Tests for the corpus pipeline and CLI. The test documents and the toxic term are synthetic."""

import corpus_pipeline
from marmita.llm import __main__ as cli
from marmita.llm.corpus import read_corpus_table
from marmita.workspace import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, mutate_text, generate_text
from tests.support import table, collect_sorted_tuples


def write_tables(spark, data_dir, rows, labels) -> str:
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id LONG, toxic INT", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    texts = {
        seed: generate_text(seed, 150) + (" grumblewort" if seed % 4 == 0 else "")
        for seed in range(100, 220)
    }
    labels = [(seed, int(seed % 4 == 0)) for seed in texts]
    texts |= {
        300: texts[101].replace(" ", "\n"),
        301: mutate_text(texts[102], 0, 1),
        302: f"<<{texts[103][:400]}>>",
    }
    data_dir = write_tables(
        spark, tmp_path, [*texts.items(), *EDGE_CASE_DOCUMENTS], labels
    )

    docs_df = read_corpus_table(spark, data_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(
            dict(
                collect_sorted_tuples(
                    docs_df.filter("doc_id BETWEEN 100 AND 399"), "doc_id", "text"
                )
            )
        )

    non_toxic = {
        doc_id: text for doc_id, text in texts.items() if "grumblewort" not in text
    }
    exact_deduped = {
        doc_id: text for doc_id, text in non_toxic.items() if doc_id != 300
    }
    near_deduped = {
        doc_id: text for doc_id, text in exact_deduped.items() if doc_id != 301
    }
    assert stage_outputs == [
        non_toxic,
        exact_deduped,
        near_deduped,
        near_deduped | {302: "<<>>"},
    ]
    assert docs_df.filter("NOT n_chars <=> length(text)").count() == 0
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert collect_sorted_tuples(
        chunks_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )


def test_cli_writes_query_result(spark, tmp_path, monkeypatch):
    data_dir = write_tables(spark, tmp_path, [(1, "a b"), (2, "a  b")], [])
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["exact_copies", "--data", data_dir, "--output", f"{tmp_path}/copies"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/copies"), "doc_id", "keep_id"
    ) == [(1, 1), (2, 1)]
