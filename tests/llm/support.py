"""Synthetic documents and helpers for the corpus operator tests."""

import hashlib
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetcells.runtime import create_local_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "asker block bucket component_id document fingerprint id ids kept keep_id name n_words pos quality row_key score "
    "shard size spans text_hash _hash _id"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: int, n_words: int, n_distinct: int = 5000) -> str:
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(n_distinct)) for _ in range(n_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "etaoinshrd"))


def perturb_text(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build rows with nulls, empty and long texts, unusual whitespace, extreme IDs, and duplicate IDs, texts and rows."""
    base_text = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, base_text),
        (5, base_text),
        (6, base_text.replace(" ", " \n\t")),
        (7, f" {base_text.upper()} "),
        (8, "Ünï cödé   文字 😀😀 \x00 \x1c \x85 İK " * 9),
        (9, long_text),
        (10, f"{long_text} more"),
        (11, generate_text(3, 40)),
        (11, generate_text(4, 40)),
        (12, "again " * 300),
        (13, "x" * 20_000),
        (None, base_text),
        (None, generate_text(5, 30)),
        (None, generate_text(5, 30)),
        (None, None),
        (-(2**63), generate_text(6, 20)),
        (2**63 - 2, generate_text(6, 20)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, adding `CONFLICTING_COLUMNS` to expose name collisions."""
    return (
        create_local_df(spark, rows, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        .repartition(3)
    )


def make_invalid_utf8_document(spark: SparkSession) -> DataFrame:
    """Create a single document whose text is "a" followed by a deliberately invalid UTF-8 byte."""
    return spark.range(1).selectExpr("id AS doc_id", "string(X'61FF') AS text")


def collect_rows(
    spark: SparkSession, data_dir: str, *columns: str, table: str = "documents"
) -> list[tuple]:
    df = spark.read.parquet(f"{data_dir}/{table}.parquet").select(
        *(columns or ("doc_id", "text"))
    )
    return [tuple(row) for row in df.collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Return the final physical plan. Call this after `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
