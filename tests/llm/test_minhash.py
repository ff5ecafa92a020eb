from functools import reduce
from statistics import mean, pstdev

import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from fleetcells.llm.minhash import (
    MinHash,
    as_hex,
    compute_fingerprints,
    with_fingerprints,
)
from fleetcells.runtime import create_local_df
from tests.llm.support import (
    documents,
    perturb_text,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    split_words,
)


def get_shingles(text):
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(a, b):
    return len(get_shingles(a) & get_shingles(b)) / len(
        get_shingles(a) | get_shingles(b)
    )


def binned_jaccard(a, b, n_bins):
    """Estimate Jaccard similarity with one-permutation hashing, keeping only the minimum shingle hash per bin."""

    def get_min_hashes(text):
        hashes = (
            reduce(lambda seed, word: xxh64_intdigest(word.encode(), seed), shingle, 42)
            for shingle in get_shingles(text)
        )
        return {value * n_bins >> 64: value for value in sorted(hashes, reverse=True)}

    bins_a = get_min_hashes(a)
    bins_b = get_min_hashes(b)
    return len(bins_a.items() & bins_b.items()) / len(bins_a | bins_b)


def estimate_similarities(spark, pairs, scheme=MinHash()):
    fingerprints_df = with_fingerprints(
        create_local_df(spark, pairs, "a string, b string").repartition(4),
        scheme,
        x="a",
        y="b",
    )
    return fingerprints_df.select("a", "b", scheme.likeness("x", "y")).collect()


def compute_estimation_errors(spark, pairs):
    return [
        estimate - jaccard(a, b)
        for a, b, estimate in estimate_similarities(spark, pairs)
    ]


@pytest.fixture(scope="module")
def pairs():
    lengths = [n_words for n_words in (12, 40, 200, 3000) for _ in range(40)]
    return [
        (
            generate_text(seed, n),
            perturb_text(generate_text(seed, n), seed, 1 + n * (seed % 9) // 90),
        )
        for seed, n in enumerate(lengths)
    ]


def test_non_empty_bins_store_low_bits_of_min_hash(spark):
    text = generate_text(1, 700)
    shingles_df = create_local_df(
        spark, zip(map(list, get_shingles(text))), "shingle array<string>"
    )
    min_hashes = {}
    for value in sorted(
        (row[0] % 2**64 for row in shingles_df.select(xxhash64("shingle")).collect()),
        reverse=True,
    ):
        min_hashes[value >> 56] = value
    [(hex_digits,)] = (
        compute_fingerprints(documents(spark, [(1, text)]))
        .select(as_hex("fingerprint"))
        .collect()
    )
    assert len(hex_digits) == 256 > len(min_hashes) > 200
    assert all(
        int(hex_digits[bin_index], 16) == value >> 3 & 15
        for bin_index, value in min_hashes.items()
    )


def test_estimates_are_close_for_short_and_long_texts(spark, pairs):
    assert max(map(abs, compute_estimation_errors(spark, pairs))) < 0.16


@pytest.mark.parametrize(
    "scheme",
    [MinHash(), MinHash(n_bins=1024, bits=1), MinHash(n_bins=256, bits=16)],
    ids=str,
)
def test_estimates_are_unbiased_and_within_independent_bin_variance(
    spark, pairs, scheme
):
    estimates = estimate_similarities(spark, pairs, scheme)
    collision_prob = 0.5**scheme.bits
    assert abs(mean(estimate - jaccard(a, b) for a, b, estimate in estimates)) < 0.015
    max_stddev = 0.5 / scheme.n_bins**0.5 / (1 - collision_prob)
    normalized_errors = [
        (estimate - binned_jaccard(a, b, scheme.n_bins)) / max_stddev
        for a, b, estimate in estimates
    ]
    assert max(map(abs, normalized_errors)) < 4 and pstdev(normalized_errors) < 1


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(compute_estimation_errors(spark, [(f"a{i}", f"b{i}") for i in range(100)]))
        < 0.08
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "none"])
def test_edge_cases_with_equal_shingles_have_equal_fingerprints(spark, rows):
    docs_df = documents(spark, rows)
    assert sorted(
        map(str, (row.doc_id for row in compute_fingerprints(docs_df).collect()))
    ) == sorted(str(row[0]) for row in rows)
    results = (
        with_fingerprints(docs_df, fingerprint="text")
        .select("text", as_hex("fingerprint"))
        .collect()
    )
    results = [(get_shingles(text), fingerprint) for text, fingerprint in results]
    for shingles, fingerprint in results:
        assert len(fingerprint) == 256
        assert all(
            other_fingerprint == fingerprint
            for other_shingles, other_fingerprint in results
            if other_shingles == shingles
        )
        assert all(
            other_fingerprint != fingerprint
            for other_shingles, other_fingerprint in results
            if not other_shingles & shingles
        )


def test_fingerprint_plan_has_no_python_udfs_or_shuffle(spark, corpus_dir):
    plan = get_executed_plan(
        compute_fingerprints(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Pandas")
    )
    assert plan.count("regexp_extract_all") == 1


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        MinHash(n_bins=100)
