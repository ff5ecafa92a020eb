import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from fleetcells.llm import quality, queries
from fleetcells.llm.terms import term_frequencies
from fleetcells.runtime import create_local_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_rows,
)
from tests.support.compare import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed):
    """Generate synthetic spam text."""
    return generate_text(seed, 30).upper().replace(" ", "!! ") * 3


@pytest.fixture(scope="module")
def training(spark):
    docs_df = documents(
        spark,
        [
            (seed, generate_text(seed, 80) if seed % 3 else junk(seed))
            for seed in range(90)
        ],
    )
    return docs_df, create_local_df(
        spark, [(seed, int(seed % 3 > 0)) for seed in range(90)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return quality.fit_quality(*training)


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return queries.quality_scores(spark, corpus_dir).collect()


def test_predicts_held_out_labels(spark, corpus_dir, scores):
    labels = dict(collect_rows(spark, corpus_dir, "doc_id", "quality", table="labels"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in scores
                if row.held_out and labels.get(row.doc_id) == label
            )
            > 0.94
        )


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, corpus_dir, scores, tmp_path
):
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels_df, docs_df = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("labels", "documents")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_blockwise_knn_scores_match_brute_force(model):
    texts = pa.array(
        [f"{generate_text(seed, 60)} {junk(seed)[: seed * 2]}" for seed in range(300)]
    )
    expected = []
    for vector in quality._project_to_latent(term_frequencies(texts), model.projection):
        similarities = (
            model.vectors.astype(float) @ vector / quality._QUANTIZATION_SCALE**2
        )
        knn_mask = similarities >= sorted(similarities)[-model.n_neighbours]
        expected.append(
            np.average(
                model.labels[knn_mask],
                weights=np.exp(similarities[knn_mask] / quality._BANDWIDTH),
            )
        )
    assert model.scores(texts) == pytest.approx(expected)
    assert min(expected) < 0.1 and max(expected) > 0.9


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "none"])
def test_edge_case_scores_match_single_text_scores(spark, model, rows):
    expected = [
        (doc_id, float(model.scores(pa.array([text or ""]))[0]))
        for doc_id, text in rows
    ]
    assert_same_rows(quality.score_quality(documents(spark, rows), model), expected)
    assert all(score == 0 for _, score in expected[:3])


def test_fit_handles_conflicting_and_invalid_labels(spark):
    labels_df = create_local_df(
        spark,
        [(5, 1), (5, 0), (4, None), (None, 1), (1, 1), (999, 1), (11, 1), (12, 7)],
        LABELS_SCHEMA,
    )
    assert sorted(
        quality.fit_quality(
            documents(spark, make_edge_case_documents()), labels_df
        ).labels
    ) == [0.5, 1.0]


def test_model_without_training_examples_rejects_only_blank_texts(spark):
    docs_df = documents(spark, [(1, "words"), (2, " "), (3, None)])
    model = quality.fit_quality(docs_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert_same_rows(
        quality.score_quality(docs_df, model), [(1, 1.0), (2, 0.0), (3, 0.0)]
    )


def test_training_sample_is_capped_at_max_examples(training):
    assert len(quality.fit_quality(*training, max_examples=20).labels) == 20


def test_drops_low_quality_rows_and_preserves_schema(spark, model):
    high_quality_rows = [
        (1, generate_text(100, 50)),
        (1, generate_text(100, 50)),
        (None, generate_text(101, 200)),
    ]
    docs_df = documents(
        spark, [*high_quality_rows, (1, junk(102)), (None, junk(103)), (2, None)]
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), high_quality_rows)
