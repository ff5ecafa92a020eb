from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

import corpus_pipeline
from fleetcells.llm import queries
from tests.llm import test_exact, test_simhash
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    collect_rows,
    sha256,
    split_words,
)
from tests.llm.test_mixing import reference_source_targets
from tests.support.compare import assert_same_rows
from tests.support.events import WORK_LABEL_PROPERTY, read_event_log_metrics


def run_pipeline_stages(spark, docs_df, corpus_dir, output_dir):
    outputs, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, corpus_dir).write.parquet(f"{output_dir}/{name}")
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
        outputs.append(docs_df.collect())
    return outputs


def get_id_text_pairs(rows):
    return [(row.doc_id, row.text) for row in rows]


def ids(rows):
    return sorted(row[0] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    filtered, exact_deduped, near_deduped, mixed, tokenized = run_pipeline_stages(
        spark, docs_df, corpus_dir, tmp_path
    )

    assert ids(filtered) == ids(
        queries.quality_scores(spark, corpus_dir).filter("predicted = 1").collect()
    )
    assert ids(exact_deduped) == ids(
        row
        for row in test_exact.reference_exact_duplicates(get_id_text_pairs(filtered))
        if row[3]
    )
    assert ids(near_deduped) == ids(
        row
        for row in test_simhash.reference_simhash_clusters(
            get_id_text_pairs(exact_deduped)
        )
        if row[0] == row[2]
    )
    assert docs_df.count() > len(filtered) > len(exact_deduped) > len(near_deduped)

    assert set(mixed) <= set(near_deduped) and set(get_id_text_pairs(mixed)) <= set(
        collect_rows(spark, corpus_dir)
    )
    assert max(Counter(mixed).values()) <= 3
    for source, target in reference_source_targets(
        [(row.doc_id, row.text, row.source) for row in near_deduped]
    )[1].items():
        max_doc_words = max(
            len(split_words(row.text)) for row in near_deduped if row.source == source
        )
        assert (
            abs(
                sum(len(split_words(row.text)) for row in mixed if row.source == source)
                - target
            )
            <= max_doc_words + 100
        )

    decoded_hashes = [(row.doc_id, row.decoded_sha256) for row in tokenized]
    assert_same_rows(
        decoded_hashes,
        [(doc_id, sha256(text)) for doc_id, text in get_id_text_pairs(mixed)],
    )
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir), tokenized)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "none"])
def test_all_stages_handle_edge_cases(spark, corpus_dir, tmp_path, rows):
    docs_df = documents(
        spark,
        [(*row, None) for row in rows],
        "doc_id bigint, text string, source string",
    )
    filtered, exact_deduped, near_deduped, mixed, tokenized = run_pipeline_stages(
        spark, docs_df, corpus_dir, tmp_path
    )
    assert all(split_words(row.text) for row in filtered)
    assert (
        len(set(exact_deduped))
        == len(exact_deduped)
        >= len(near_deduped)
        >= min(len(rows), 5)
    )
    assert set(mixed) <= set(near_deduped) and len(tokenized) == len(mixed) >= min(
        len(rows), 1
    )


def test_queries_recover_from_lost_shuffle_output(spark, data_root):
    """Simulate executor loss by unregistering shuffle output, as Spark does when an executor dies."""
    query_fns = [queries.repeated_passages, queries.exact_duplicate_groups]
    query_fns += [queries.near_duplicate_groups, queries.source_mix]

    def run_query(query):
        spark.sparkContext.setLocalProperty(WORK_LABEL_PROPERTY, __name__)
        return query(spark, str(data_root / "sf0.001")).collect()

    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(len(query_fns)) as pool:
        expected = list(pool.map(run_query, query_fns))
        futures, interval_s = [
            pool.submit(run_query, query) for query in query_fns
        ], 0.3
        while wait(futures, timeout=interval_s).not_done:
            spark_env.mapOutputTracker().removeOutputsOnHost(
                spark_env.blockManager().blockManagerId().host()
            )
            interval_s *= 1.15

    for future, rows in zip(futures, expected):
        assert_same_rows(future.result(), rows)
    assert read_event_log_metrics(spark)[__name__].n_failed_fetches > 0
