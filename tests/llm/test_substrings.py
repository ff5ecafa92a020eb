import math
import random

import pytest

from fleetcells.llm import queries, queries_sql
from fleetcells.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    collect_rows,
    sha256,
    split_words,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples


def reference_substring_dedup(rows, window=13):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, _, words in sorted(ranked_docs, key=lambda row: row[0]):
        for ngram in get_ngrams(words):
            min_rank_by_ngram.setdefault(ngram, rank)
    for rank, doc_id, words in ranked_docs:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        ), len(words), len(removed)


@pytest.mark.parametrize("period", [*range(1, 16), 22, 50, 64])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * math.sqrt(period) + 1


def test_minimum_match_length_is_13_words_at_every_alignment(spark):
    rows, expected = [], []
    for case, (length, offset_a, offset_b) in enumerate(
        (n, a, b) for n in (12, 13) for a in range(7) for b in range(7)
    ):
        passage = generate_text(case, length)
        rows += [
            (2 * case, f"{'a ' * offset_a}{passage}"),
            (2 * case + 1, f"{'b ' * offset_b}{passage}"),
        ]
        expected += [
            (2 * case, []),
            (2 * case + 1, [(offset_b, 13)] if length == 13 else []),
        ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "removed"),
        expected,
    )


@pytest.mark.parametrize(
    "window, period, shard_bytes",
    [(13, 7, 500), (13, 13, 10**6), (9, 3, 2000), (4, 1, 999)],
)
def test_two_word_vocabulary_matches_brute_force(spark, window, period, shard_bytes):
    rng = random.Random(window)
    rows = [
        (rng.randrange(400), generate_text(seed, rng.randrange(60), n_distinct=2))
        for seed in range(150)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), window, period, shard_bytes
    )
    assert_same_rows(result_df.drop("removed"), reference_substring_dedup(rows, window))


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_edge_cases_match_brute_force(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).drop("removed"),
        reference_substring_dedup(rows),
    )


def test_passage_shared_by_all_documents_is_kept_only_in_first(spark):
    rows = [
        (
            doc_id,
            f"{'own%d ' % doc_id * (doc_id % 9)}{generate_text(0, 55)} end{doc_id}",
        )
        for doc_id in range(2000)
    ]
    result_df = remove_repeated_passages(documents(spark, rows), shard_bytes=20_000)
    assert to_sorted_tuples(result_df.groupBy("n_removed").min("doc_id")) == [
        (0, 0),
        (55, 1),
    ]
    assert result_df.filter("n_removed = 0").count() == 1


def test_rejects_period_larger_than_window(spark):
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents(spark, []), window=5, period=7)


def test_query_matches_brute_force_and_sql_with_single_file_scan(
    spark, corpus_dir, assert_matches_sql
):
    expected = [
        (doc_id, n_words, n_removed, sha256(deduped_text))
        for doc_id, deduped_text, n_words, n_removed in reference_substring_dedup(
            collect_rows(spark, corpus_dir)
        )
    ]
    result_df = queries.repeated_passages(spark, corpus_dir)
    assert_same_rows(result_df, expected)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string>"
    )
    assert get_executed_plan(result_df).count("FileScan") == 1
    assert_matches_sql(result_df, queries_sql.REPEATED_PASSAGES)
