"""Queries that run the corpus operators on a directory of tables. Large values are returned as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from fleetcells.llm import (
    bpe,
    exact,
    licenses,
    mixing,
    pii,
    quality,
    simhash,
    substrings,
    warc,
)
from fleetcells.llm.corpus import read_corpus_table
from fleetcells.runtime import new_scratch_folder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents; return word counts and a digest of the remaining text."""
    cleaned = substrings.remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return groups.select(
        "doc_id", simhash.as_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. The counts and digest cover only the context-independent `PLAIN_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.PLAIN_KINDS
        ),
        _sha256(format_spans(filter_spans(*pii.PLAIN_KINDS))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def compute_token_digests(tokenized: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each `bpe.round_trip` row's token count, digests of its token ids and decoded bytes, and `extra_cols`."""
    return tokenized.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
        *extra_cols,
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the default vocabulary and decode it again."""
    return compute_token_digests(
        bpe.round_trip(_read_documents(spark, data_dir), bpe.read_vocabulary(spark))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    mix = mixing.mix_sources(_read_documents(spark, data_dir))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first id and size of each document's duplicate group, matching on whitespace-normalized text."""
    return exact.find_exact_duplicates(_read_documents(spark, data_dir)).drop("row_key")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions. The `base` columns cover only the four most common license names."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    template_names = [template.name for template in licenses.NAMED_LICENSES]
    base_matches = F.filter(
        "matches", lambda match: match.template.isin(template_names)
    )
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in the shared folder, with duplicates as revisit records, and read them back."""
    archive_dir = new_scratch_folder(spark)
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).records.select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit a quality model on the `labels` table, holding out a quarter of it for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.fit_quality(_read_documents(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, whether it meets the threshold, and whether it is in the holdout set."""
    scored = quality.score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
