"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
input table directory. All stages but the last preserve the columns of ``docs``. Null and empty texts pass every
filter, and exact deduplication keeps one of them; see the operators for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from marmita.llm.corpus import read_corpus_table
from marmita.llm.exact_dedup import drop_duplicates
from marmita.llm.near_dedup import remove_near_duplicates
from marmita.llm.packing import pack
from marmita.llm.queries import WORD_TOKENIZER, tokenizer_file, toxicity_model
from marmita.llm.substring_dedup import remove_duplicate_spans
from marmita.workspace import IntermediateTables, materialize

# Minimum length of a duplicate span. Short enough to catch any passage over 50 words, and long enough to skip
# most boilerplate sentences, which do not justify editing a document.
PASSAGE_BYTES = 100


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents."""
    return toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the lowest id."""
    return drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, at 80% similarity over five-word shingles."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and recompute ``n_chars``."""
    deduplicated_df = remove_duplicate_spans(docs, PASSAGE_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", coalesce(length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks with token ids and positions in the packed sequences."""
    return pack(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    *filters, (last_name, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    stale_dfs = []
    with IntermediateTables(spark, "pipeline") as intermediates:
        for _, stage in filters:
            docs = intermediates.store(stage(spark, docs, sf_dir))
            intermediates.release(*stale_dfs)
            stale_dfs = [docs]
        return materialize(last_stage(spark, docs, sf_dir), last_name)
