"""Helpers for reading corpus tables and joining per-document decisions back to the source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from fleetcells.operators.joins import materialize_with_stats
from fleetcells.runtime import materialize_with_metrics
from fleetcells.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Build a non-null row key that distinguishes different texts with the same or a null `doc_id`."""
    text_hash = xxhash64(text_or_empty(), isnull("doc_id"))
    return struct(
        zeroifnull(document_id()).alias("id"), text_hash.alias("text_hash")
    ).alias("row_key")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` (with nulls replaced by empty strings) and `extra_columns`."""
    return docs.select(document_id(), text_or_empty().alias("text"), *extra_columns)


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Like `select_texts`, but replace invalid UTF-8 with U+FFFD for tasks that decode the text."""
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join `decisions` on `row_key`, nesting the columns of `docs` in a `document` struct to avoid name collisions."""
    flat_decisions = materialize_with_stats(
        decisions.select("row_key.*", *decisions.drop("row_key").columns)
    )
    nested_docs = docs.select(struct("*").alias("document"), row_key()).select(
        "document", "row_key.*"
    )
    return flat_decisions.join_to(nested_docs, ["id", "text_hash"], how)


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `docs` using each row's `row_key` and `kept` flag in `decisions`, keeping at most one row per key."""
    per_key = decisions.groupBy("row_key").agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicates, metrics = materialize_with_metrics(
        per_key.filter("NOT kept OR n_rows > 1"), n_repeated=count_if("kept")
    )
    joined = join_decisions(docs, duplicates.drop("n_rows"), "left")
    deduplicated = joined.filter("kept IS NULL").select("document")
    if metrics["n_repeated"]:
        canonical_doc = min_by("document", col("document").cast("string")).alias(
            "document"
        )
        deduplicated = deduplicated.union(
            joined.filter("kept")
            .groupBy("id", "text_hash")
            .agg(canonical_doc)
            .select("document")
        )
    return deduplicated.select("document.*")
