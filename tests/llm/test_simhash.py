import random
from functools import reduce
from itertools import combinations

import pytest
import xxhash

from fleetcells.llm import queries, simhash
from fleetcells.runtime import create_local_df
from tests.llm.support import (
    ascii_lower,
    documents,
    perturb_text,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    split_words,
)
from tests.support.compare import assert_same_rows

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1 if words else 0))
    ]
    bits = [
        format(xxhash.xxh64_intdigest(shingle.encode(), 42), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def reference_simhash_clusters(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_pairs_within_distance(distinct_fingerprints)
    )
    for doc_id, doc_fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, fingerprint in doc_fingerprints
            if fingerprint in components[doc_fingerprint] and other_id is not None
        ]
        yield doc_id, f"{doc_fingerprint:016x}", min(member_ids, default=None)


def run_simhash_clustering(spark, rows, **kwargs):
    result_df = simhash.find_near_duplicates(documents(spark, rows), **kwargs)
    return result_df.select("doc_id", simhash.as_hex("fingerprint"), "component_id")


@pytest.mark.parametrize(
    ("distance", "n_segments", "block_size"),
    [(4, 3, 1024), (4, 3, 16), (4, 2, 50), (3, 5, 30)],
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, distance, n_segments, block_size
):
    rng, fingerprints = random.Random(block_size), set()

    def flip_random_bits(fingerprint, bit_positions, n_bits):
        return reduce(
            lambda acc, bit: acc ^ 1 << bit,
            rng.sample(bit_positions, n_bits),
            fingerprint,
        )

    for _ in range(300):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            flip_random_bits(base, range(64), rng.choice([distance, distance + 1])),
        }
    fingerprints |= {
        flip_random_bits(0, range(3, 64, 4), rng.randrange(7)) for _ in range(700)
    }
    signed_fingerprints = [
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints
    ]

    fingerprints_df = create_local_df(
        spark, zip(signed_fingerprints), "fingerprint bigint"
    )
    edges = (
        simhash._build_similarity_edges(
            fingerprints_df, distance, n_segments, block_size
        )
        .distinct()
        .collect()
    )
    pairs = find_pairs_within_distance(signed_fingerprints, distance)
    assert find_connected_components(
        signed_fingerprints, edges
    ) == find_connected_components(signed_fingerprints, pairs)
    assert block_size < 1024 or len(edges) < len(pairs) / 2


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_edge_cases_match_brute_force(spark, rows):
    assert_same_rows(
        run_simhash_clustering(spark, rows), reference_simhash_clusters(rows)
    )


def test_dense_cluster_and_long_chain_match_brute_force(spark):
    rows = [(seed, perturb_text(generate_text(1, 300), seed, 1)) for seed in range(200)]
    text = generate_text(2, 1500)
    for seed in range(300, 200, -1):
        rows.append((seed, text := perturb_text(text, seed, 2)))
    assert_same_rows(
        run_simhash_clustering(spark, rows, block_size=8),
        reference_simhash_clusters(rows),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    rows = [(3, text), (None, other_text)] * 2 + [
        (4, perturb_text(text, 1, 1)),
        (5, text.upper()),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text", "kept"),
        [(3, text, "extra"), (None, other_text, "extra")],
    )


def test_query_matches_brute_force(spark, corpus_dir):
    result_df = queries.near_duplicate_groups(spark, corpus_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(
        result_df, reference_simhash_clusters(collect_rows(spark, corpus_dir))
    )
