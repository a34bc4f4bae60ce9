"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import run_duckdb, table, collect_sorted_tuples

Document = tuple[int | None, str | None]

# Column names that the operators also use internally.
CLASHING_COLUMNS = "id ROW text_hash block content kept score spans ids label key pool group host".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "one"),
    (6, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (-7, generate_text(1, 60).replace(" ", " \n ")),
    (8, generate_text(2, 60)),
    (8, generate_text(3, 60)),
    (None, generate_text(2, 60)),
    (None, generate_text(4, 60)),
    (None, None),
    (9, "ÀÉÎ çã 漢字 🙂 é no\u00a0break\x1c\x85 \x00\x00 it's 2024!!  \n\n" * 6),
    (
        2**62,
        "x " + "ÀÉÎ çã 漢字 🙂 é no\u00a0break\x1c\x85 \x00\x00 it's 2024!!  \n\n" * 3,
    ),
    (10, "a" * 3000),
    (11, "a" * 70 + "b"),
    (12, generate_text(5, 60_000)),
    (
        13,
        f"{generate_text(6, 20)} {generate_text(5, 60_000)[200_000:200_400]} {generate_text(7, 20)}",
    ),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns to expose name collisions."""
    docs_df = table(spark, "doc_id LONG, text STRING", rows).coalesce(3)
    return docs_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders null IDs last."""
    return float("inf") if doc_id is None else doc_id


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def fail_on_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after its last batch."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(inject_failure, df.schema)


def assert_agrees_with_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` matches the DuckDB result on the columns that ``query`` returns."""
    expected = run_duckdb(data_dir, query)
    assert collect_sorted_tuples(df, *expected.schema.names) == in_order(
        tuple(row.values()) for row in expected.to_pylist()
    )
