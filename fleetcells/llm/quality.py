"""Text quality scoring with k-nearest neighbours over labelled documents.

Each text is a bag of hashed terms weighted by TF-IDF. Latent semantic analysis of a bounded labelled
sample yields a few dozen components, and the sample's latent vectors are broadcast. Documents are
compared with all of them in blocks and scored by a similarity-weighted vote of their nearest neighbours.

The terms capture writing style rather than topic, so one model works for all languages.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, xxhash64

from fleetcells.llm.batches import split_batches
from fleetcells.llm.corpus import document_id, row_key, select_texts, join_decisions
from fleetcells.llm.terms import N_TERMS, term_frequencies

MAX_EXAMPLES = 8192
N_DIMENSIONS = 48
N_NEIGHBOURS = 15
THRESHOLD = 0.7

# A neighbour's weight decays to 1/e when its cosine similarity is this far below the nearest neighbour's.
_BANDWIDTH = 0.1
# Unit vectors are scaled by this factor and rounded. Their dot products are then exact in single
# precision, so scores don't depend on summation order.
_QUANTIZATION_SCALE = 2048
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the term-to-latent projection, the distinct training vectors and their mean labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        frequencies = term_frequencies(texts)
        has_words = frequencies.any(axis=1)
        if not len(self.labels):
            return has_words.astype(float)
        vectors = _project_to_latent(frequencies, self.projection)
        block_scores = [
            self._vote(vectors[start : start + _BLOCK_ROWS])
            for start in range(0, len(vectors), _BLOCK_ROWS)
        ]
        return np.concatenate(block_scores) * has_words

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean label of each vector's k nearest neighbours, including ties with the k-th."""
        similarities = vectors @ self.vectors.T
        n_nearest = min(self.n_neighbours, len(self.labels))
        row_idx, example_idx = np.nonzero(
            similarities >= np.partition(similarities, -n_nearest)[:, [-n_nearest]]
        )
        cosine_gaps = (
            similarities.max(axis=1)[row_idx] - similarities[row_idx, example_idx]
        ).astype(float) / _QUANTIZATION_SCALE**2
        weights = np.exp(-cosine_gaps / _BANDWIDTH)
        return np.bincount(row_idx, weights * self.labels[example_idx]) / np.bincount(
            row_idx, weights
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _project_to_latent(frequencies: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return np.rint(
        _QUANTIZATION_SCALE * _normalize_rows(frequencies @ projection)
    ).astype(np.float32)


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect term frequencies and labels for the labelled documents with the lowest id hashes, sorted by id."""
    texts = select_texts(docs)
    valid_labels = labels.select(document_id(), col("quality").cast("double")).filter(
        "quality BETWEEN 0 AND 1"
    )
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms = pa.array(
                list(term_frequencies(batch["text"])), pa.list_(pa.float32())
            )
            yield batch.drop_columns("text").append_column("terms", terms)

    features = examples.mapInArrow(
        count_terms, "doc_id bigint, label double, terms array<float>"
    )
    features = features.toArrow().sort_by("doc_id")
    frequencies = (
        features["terms"].combine_chunks().flatten().to_numpy().reshape(-1, N_TERMS)
    )
    has_words = frequencies.any(axis=1)
    return frequencies[has_words], features["label"].to_numpy()[has_words]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_dimensions: int = N_DIMENSIONS,
    n_neighbours: int = N_NEIGHBOURS,
) -> QualityModel:
    """Fit a model on the `docs` whose `doc_id` has a `quality` between 0 and 1 in `labels`.

    Uses at most `max_examples` documents, which bounds the data collected (4 KB each) and broadcast.
    Null labels, null ids and texts without words are ignored. An id with several labels uses their mean,
    and an id with several texts uses the lexicographically largest.
    """
    frequencies, train_labels = _collect_training_examples(docs, labels, max_examples)
    idf = 1 + np.log(
        (1 + len(train_labels)) / (1 + np.count_nonzero(frequencies, axis=0))
    )
    tfidf = _normalize_rows(frequencies * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
    projection = (
        idf[:, None] * eigenvectors[:, -max(1, min(n_dimensions, len(train_labels))) :]
    )

    # Deduplicate the vectors so that copies of one text don't crowd out all other neighbours.
    vectors, inverse, counts = np.unique(
        _project_to_latent(frequencies, projection),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    return QualityModel(
        projection, vectors, np.bincount(inverse, train_labels) / counts, n_neighbours
    )


def _score_rows(df: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the `text` column of `df` with its quality `score`."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(astuple(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            scores = QualityModel(*broadcast_model.value).scores(batch["text"])
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    return df.mapInArrow(
        score_batches, df.drop("text").withColumn("score", expr("double(NULL)")).schema
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` between 0 and 1 based only on its text. Requires no shuffle.

    Null texts and texts without words score 0. A model with no training examples scores all other texts 1,
    so that it rejects nothing. Null ids and duplicate rows pass through; other columns are ignored.
    """
    return _score_rows(select_texts(docs), model)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows whose `score_quality` score is at least `threshold`, preserving all columns."""
    rejected = _score_rows(select_texts(docs, row_key()), model).filter(
        col("score") < threshold
    )
    return join_decisions(docs, rejected.select("row_key"), "left_anti").select(
        "document.*"
    )
