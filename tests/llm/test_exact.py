import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from fleetcells.llm import exact, queries, queries_sql
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    sha256,
)
from tests.support.compare import assert_same_rows
from tests.support.events import read_event_log_metrics, named_work


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, doc_ids in groups.items():
        doc_ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        yield from (
            (doc_id, doc_ids[0], len(doc_ids), i == 0, sha256(text))
            for i, doc_id in enumerate(doc_ids)
        )


def run_exact_duplicates(spark, rows, block_bytes):
    return exact.find_exact_duplicates(documents(spark, rows), block_bytes).drop(
        "row_key"
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_edge_cases_match_reference(spark, rows):
    assert_same_rows(
        run_exact_duplicates(spark, rows, 16_384), reference_exact_duplicates(rows)
    )


def test_distinguishes_texts_with_shared_blocks(spark, like_a_cluster):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["ab", "ba", "a", "é", " \n"], k=rng.randrange(8)))
        for _ in range(600)
    ]
    rows = [(rng.randrange(500), text) for text in texts]
    rows += rows[:50]
    assert_same_rows(
        run_exact_duplicates(spark, rows, 2), reference_exact_duplicates(rows)
    )


def test_sort_key_collisions_get_distinct_ranks_and_boundary_rows():
    blocks = pa.table(
        {
            "sort_key": [1, 1, 1, 2, 2, 3, 3],
            "block": [b"a", b"a", b"b", b"c", b"c", b"d", b"e"],
        }
    )
    ranked = pa.Table.from_batches(
        exact._rank_within_partition(blocks.to_batches(max_chunksize=2))
    ).to_pylist()
    assert [row["rank"] for row in ranked if not row["border"]] == [0, 0, 1, 2, 2, 3, 4]
    assert {row["border"]: row["rank"] for row in ranked if row["border"]} == {
        b"a": 0,
        b"b": 1,
        b"d": 3,
        b"e": 4,
    }


def test_large_duplicate_group_does_not_cause_shuffle_skew(spark, like_a_cluster):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 2 else 0, 12))
        for doc_id in range(8000)
    ]
    with named_work(spark, __name__):
        text_ids_df = exact.compute_text_ids(documents(spark, rows), block_bytes=40)
    assert text_ids_df.select("level", "name").distinct().count() == 4001
    stages = [
        task_rows
        for task_rows in read_event_log_metrics(spark)[__name__].shuffled_rows.values()
        if len(task_rows) >= 8
    ]
    assert all(
        max(task_rows) < sum(task_rows) / 4
        for task_rows in stages
        if sum(task_rows) > 1000
    )


def test_deduplication_keeps_one_unmodified_row_per_text(spark):
    rows = [
        (2, "a  b"),
        (2, "a  b"),
        (3, "a b"),
        (4, "a b "),
        (None, "a\tb"),
        (None, "c"),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = exact.drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(2, "a  b"), (4, "a b "), (None, "c"), (5, None)],
    )


def test_deduplicates_whitespace_variants_with_same_id(spark):
    rows = [(1, "a b"), (1, "a  b"), (None, "c d"), (None, "c\nd")]
    assert_same_rows(
        run_exact_duplicates(spark, rows, 100), reference_exact_duplicates(rows)
    )


def test_query_matches_reference_and_sql(spark, corpus_dir, assert_matches_sql):
    result_df = queries.exact_duplicate_groups(spark, corpus_dir)
    assert result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    assert_same_rows(
        result_df, reference_exact_duplicates(collect_rows(spark, corpus_dir))
    )
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS)
