import random
from collections import Counter, defaultdict

import pytest

from fleetcells.llm import queries
from fleetcells.llm.mixing import mix_sources, apply_mix
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    split_words,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples

SCHEMA = "doc_id bigint, text string, source string"


def reference_source_targets(rows, weights=None, share=1.0):
    """Return word counts and targets per source, redistributing the excess until no target exceeds its cap."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = weights or {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        remaining_budget = share * sum(sizes.values()) - sum(
            targets[source] for source in sizes.keys() - uncapped
        )
        targets |= {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if targets[source] > 3 * sizes[source]
        }
        targets |= {source: 3.0 * sizes[source] for source in over_cap}
        uncapped = uncapped - over_cap if over_cap else set()
    return sizes, targets


def assert_meets_targets(actual, rows, slack, **kwargs):
    sizes, targets = reference_source_targets(rows, **kwargs)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    actual, sampled_words = actual.collect(), Counter()
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in actual],
        expected,
    )
    for row in actual:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= slack + target / 200
        for source, target in targets.items()
    ), sampled_words


@pytest.fixture(scope="module")
def uneven():
    rng = random.Random(1)
    sources = (
        ["big"] * 200
        + ["Zed"] * 60
        + ["é"] * 50
        + ["😀"] * 4
        + ["￮"] * 12
        + [""] * 40
        + [None]
    )
    return [
        (doc_id, generate_text(doc_id, rng.randrange(300)), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, uneven):
    return mix_sources(
        documents(spark, uneven, SCHEMA), block_words=25, shard_blocks=100
    )


def test_sources_are_within_one_block_of_targets(mix, uneven):
    assert_meets_targets(mix.documents, uneven, slack=mix.block_words)


def test_quotas_match_sainte_lague_apportionment(spark, uneven):
    weights = {"big": 5.3, "Zed": 2.1, "é": 1.0}
    mix = mix_sources(
        documents(spark, uneven, SCHEMA),
        weights,
        share=0.5,
        block_words=10,
        shard_blocks=7,
    )
    assert_meets_targets(
        mix.documents, uneven, mix.block_words, weights=weights, share=0.5
    )
    allocated, quotas = Counter(), Counter()
    for block_index in range(
        round(sum(reference_source_targets(uneven)[0].values()) / 2 / 10)
    ):
        next_source = max(
            sorted(weights),
            key=lambda source: round(weights[source] / (2 * allocated[source] + 1), 12),
        )
        allocated[next_source] += 1
        quotas[block_index // 7, next_source] += 1
    assert_same_rows(mix.quotas, [(*key, n_blocks) for key, n_blocks in quotas.items()])


def test_pieces_fill_fixed_size_blocks_and_sample_each_source_evenly(mix, uneven):
    block_sizes = Counter()
    sample_counts = defaultdict(Counter)
    for piece in mix.pieces.collect():
        block_sizes[piece.shard, piece.slot, piece.source] += piece.n_words
        sample_counts[piece.source].update(
            (piece.doc_id, piece.first_word + offset) for offset in range(piece.n_words)
        )
    assert sorted(100 * shard + slot for shard, slot, _ in block_sizes) == list(
        range(len(block_sizes))
    )
    assert (
        max(
            Counter(
                source for (_, _, source), size in block_sizes.items() if size != 25
            ).values()
        )
        == 1
    )
    for source, counts in sample_counts.items():
        word_keys = [
            (doc_id, pos)
            for doc_id, text, doc_source in uneven
            if doc_source == source
            for pos in range(len(split_words(text)))
        ]
        assert counts.keys() <= set(word_keys)
        assert max(counts.values()) <= min(3, 1 + min(counts[key] for key in word_keys))


def test_sampling_depends_on_seed_but_not_partitioning(spark, mix, uneven):
    docs_df = documents(spark, uneven[::-1], SCHEMA).repartition(5)
    assert to_sorted_tuples(
        mix_sources(docs_df, block_words=25, shard_blocks=100).pieces
    ) == to_sorted_tuples(mix.pieces)
    assert to_sorted_tuples(
        mix_sources(docs_df, block_words=25, seed=7).documents
    ) != to_sorted_tuples(mix.documents)


def test_apply_mix_repeats_whole_documents_by_planned_copy_count(spark, mix, uneven):
    docs_df = documents(spark, uneven, SCHEMA)
    planned_rows = mix.documents.collect()
    mixed_df = apply_mix(docs_df, mix)
    assert mixed_df.dtypes == docs_df.dtypes
    assert all(
        abs(row.n_copies * row.size - row.taken) < max(row.size, 1)
        for row in planned_rows
    )
    expected = [uneven[row.doc_id] for row in planned_rows for _ in range(row.n_copies)]
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), expected)


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_edge_cases_meet_source_targets(spark, rows):
    rows = [
        (doc_id, text, [None, "a", "b"][len(text) % 3] if text else "empty")
        for doc_id, text in rows
    ]
    mix = mix_sources(documents(spark, rows, SCHEMA))
    assert_meets_targets(mix.documents, rows, mix.block_words)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents(spark, [], SCHEMA), {"a": -1})


def test_query_meets_source_targets(spark, corpus_dir):
    rows = collect_rows(spark, corpus_dir, "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, corpus_dir), rows, slack=100)
