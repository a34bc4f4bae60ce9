"""Entry points with the signature ``(spark, data_dir)`` that run an operator on a full table and report the results.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``. Tokenizer files are read
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from marmita.llm import bpe, kneser_ney, toxicity
from marmita.llm.corpus import is_held_out, read_corpus_table
from marmita.llm.exact_dedup import find_duplicates
from marmita.llm.near_dedup import find_near_duplicates
from marmita.llm.packing import pack
from marmita.llm.substring_dedup import find_duplicate_spans
from marmita.llm.url_filter import Rule, classify_urls

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out one fold for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return toxicity.train(documents, labels.filter(~is_held_out(TOXICITY_FOLDS)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag whether its label was held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores_df = toxicity_model(spark, documents, data_dir).score(documents)
    return scores_df.select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and token id checksum."""
    pieces_df = pack(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining bytes."""
    return find_duplicate_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("remaining")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode every document, returning digests of the token ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.from_rank_file(
        tokenizer_file(BYTE_RANKS, tokenizer_dir)
    )
    return bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization."""
    return find_duplicates(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Kneser-Ney model trained on 90% of the corpus, alongside a unigram baseline."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = kneser_ney.train(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
