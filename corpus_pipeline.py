"""Turn raw documents into training tokens: quality filtering, exact and near deduplication, mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last return rows from their input, with every column and the text unchanged. See each
stage's operator docstring for how edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetcells.llm import bpe, exact, mixing, quality, simhash
from fleetcells.llm.corpus import read_corpus_table
from fleetcells.llm.queries import quality_model, compute_token_digests
from fleetcells.runtime import ScratchTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the model trained on the labelled data in `sf_dir`, including those with no words."""
    return quality.drop_low_quality(docs, quality_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest id."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates by SimHash, keeping the row with the lowest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times and keeps its id."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids` and token count, with digests of the ids and of the decoded text."""
    return compute_token_digests(
        bpe.round_trip(docs, bpe.read_vocabulary(spark)), "ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        result = ScratchTable(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs
