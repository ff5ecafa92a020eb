"""Near-duplicate detection with SimHash and multi-index hashing.

Each fingerprint is split into a few segments, each indexed in its own table. Two fingerprints within the
distance threshold are within a smaller radius in at least one segment. Every table entry therefore probes
a small Hamming ball around its segment value, and the candidates are verified on their full distance.

Fingerprints are deduplicated before indexing. Skewed entries are split into blocks, and a task that
compares two blocks emits a spanning forest of their matches rather than every edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lower,
    lpad,
    posexplode,
)

from fleetcells.functions.literals import typed_literal
from fleetcells.llm.batches import (
    WordBatch,
    counts_to_offsets,
    expand_group_indices,
    split_batches,
)
from fleetcells.llm.corpus import row_key, select_texts, apply_dedup_decisions
from fleetcells.operators.graph import connected_components
from fleetcells.operators.joins import SizedJoinSide, materialize_with_stats, skew_join
from fleetcells.runtime import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_SIZE = 1024
# Above this many distinct fingerprints, false positives in three tables cost more than larger Hamming balls in two.
MAX_FINGERPRINTS_FOR_THREE_SEGMENTS = 1 << 30

_PAIRS_PER_CHUNK = 1 << 20
# Blocks with at most this many pairs are checked in the join, to filter out false positives early.
_LOW_PAIR_THRESHOLD = 16
# Blocks with at least this many pairs are compared as a matrix, to avoid enumerating the pairs.
_HIGH_PAIR_THRESHOLD = 512


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = WordBatch(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - lengths + 1, 0)
    text_idx, positions = expand_group_indices(n_shingles)
    shingles = words.runs(words.bounds[text_idx] + positions, lengths[text_idx])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(text_idx),
    )

    has_words = n_shingles > 0
    starts = counts_to_offsets(n_shingles)[:-1][has_words]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        n_set = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[has_words] |= (2 * n_set > n_shingles[has_words]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and 64-bit SimHash `fingerprint`.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, after ASCII
    lowercasing. A text shorter than a shingle counts as one shingle; a text without words hashes to zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = pa.array(_compute_fingerprints(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = select_texts(docs, row_key())
    return texts.mapInArrow(
        fingerprint_batches,
        texts.drop("text").withColumn("fingerprint", expr("bigint(NULL)")).schema,
    )


def build_search_tables(max_distance: int, n_segments: int) -> list[dict]:
    """Return each table's segment `mask` and the Hamming `ball` of bit flips to probe.

    The sum of (radius + 1) over all tables exceeds `max_distance`, so no pair within that distance is missed.
    """
    tables = []
    for table_no in range(min(n_segments, max_distance + 1)):
        bits = [
            1 << bit
            for bit in np.array_split(np.arange(64), n_segments)[table_no].tolist()
        ]
        radius = (max_distance - table_no) // n_segments
        ball = [
            sum(flipped)
            for n_flips in range(radius + 1)
            for flipped in combinations(bits, n_flips)
        ]
        mask, *ball = np.array([sum(bits), *ball], np.uint64).view(np.int64).tolist()
        tables.append({"mask": mask, "ball": ball})
    return tables


def _build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges (`src`, `dst`) to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    roots, (src, dst) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        needs_merge = roots[src] != roots[dst]
        src = roots[src][needs_merge]
        dst = roots[dst][needs_merge]
    has_parent = nodes != nodes[roots]
    return nodes[has_parent], nodes[roots][has_parent]


def _find_close_pairs(a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    """Broadcast `a` and `b` to a common shape and return the pairs within `max_distance` as a two-row array."""
    is_close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
    return np.stack([side[is_close] for side in np.broadcast_arrays(a, b)])


def _verified(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints in each row's two blocks, about `_PAIRS_PER_CHUNK` pairs at a time."""
    for batch in batches:
        n_left, n_right = (
            pc.list_value_length(batch[name]).to_numpy().astype(np.int64)
            for name in ("own", "found")
        )
        left, right = (batch[name].flatten().to_numpy() for name in ("own", "found"))
        left_offsets, right_offsets, n_pairs = (
            counts_to_offsets(n_left),
            counts_to_offsets(n_right),
            n_left * n_right,
        )
        _, chunk_starts = np.unique(
            counts_to_offsets(n_pairs)[:-1] // _PAIRS_PER_CHUNK, return_index=True
        )
        for rows in np.split(np.arange(batch.num_rows), chunk_starts[1:]):
            small_rows, large_rows = (
                rows[n_pairs[rows] < _HIGH_PAIR_THRESHOLD],
                rows[n_pairs[rows] >= _HIGH_PAIR_THRESHOLD],
            )
            row_idx, pair_idx = expand_group_indices(n_pairs[small_rows])
            row_idx = small_rows[row_idx]
            left_idx, right_idx = np.divmod(pair_idx, n_right[row_idx])
            candidates = [
                (
                    left[left_offsets[row_idx] + left_idx],
                    right[right_offsets[row_idx] + right_idx],
                )
            ]
            candidates += [
                (
                    left[left_offsets[i] : left_offsets[i + 1], None],
                    right[right_offsets[i] : right_offsets[i + 1]],
                )
                for i in large_rows
            ]
            close_pairs = np.hstack(
                [_find_close_pairs(a, b, max_distance) for a, b in candidates]
            )
            yield pa.record_batch(
                list(_build_spanning_forest(*close_pairs)), ["a", "b"]
            )


def _with_block_count(entries: DataFrame, skewed_entries: SizedJoinSide) -> DataFrame:
    return skewed_entries.join_to(entries, ["table_no", "entry"], "left").fillna(
        {"n_blocks": 1}
    )


def _build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, n_segments: int, block_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) over distinct `fingerprints` with the same connected components as all close pairs."""
    tables = typed_literal(
        build_search_tables(max_distance, n_segments),
        "array<struct<mask: bigint, ball: array<bigint>>>",
    )
    entries = fingerprints.select(
        "fingerprint", posexplode(tables["mask"]).alias("table_no", "mask")
    )
    entries = entries.selectExpr(
        "table_no", "fingerprint & mask AS entry", "fingerprint"
    )
    block_counts = entries.groupBy("table_no", "entry").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    skewed_entries = materialize_with_stats(block_counts.filter("n_blocks > 1"))
    blocks = (
        _with_block_count(entries, skewed_entries)
        .groupBy(
            "table_no", "entry", expr("pmod(xxhash64(fingerprint), n_blocks) AS block")
        )
        .agg(collect_list("fingerprint").alias("found"))
    )

    # Hamming distance is symmetric, so each block probes only itself and the blocks that sort after it.
    lookups = (
        blocks.selectExpr(
            "table_no", "entry AS own_entry", "block AS own_block", "found AS own"
        )
        .withColumn("flips", explode(tables[col("table_no")]["ball"]))
        .withColumn("entry", expr("own_entry ^ flips"))
        .filter("entry >= own_entry")
    )
    lookups = _with_block_count(lookups, skewed_entries).selectExpr(
        "table_no",
        "entry",
        "own",
        "explode(sequence(if(flips = 0, own_block, 0), n_blocks - 1)) AS block",
    )
    has_close_pair = f"exists(own, a -> exists(found, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance}))"
    candidates = lookups.join(blocks, ["table_no", "entry", "block"])
    candidates = candidates.filter(
        f"bigint(size(own)) * size(found) > {_LOW_PAIR_THRESHOLD} OR {has_close_pair}"
    ).select("own", "found")
    return candidates.mapInArrow(partial(_verified, max_distance), "a bigint, b bigint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the `compute_simhashes` rows with `component_id`, the smallest id in each row's connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. `kept` marks the row with that id,
    or one of them if several texts share it. `n_segments` and `block_size` affect only performance.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows get identical results.
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    hashed_docs = materialize(compute_simhashes(docs, shingle_words))
    first_doc = expr(
        "min(struct(doc_id IS NULL AS lacks_id, doc_id, row_key)) AS first"
    )
    fingerprints, metrics = materialize_with_metrics(
        hashed_docs.groupBy("fingerprint").agg(first_doc), n_distinct=count("*")
    )
    n_segments = n_segments or (
        3 if metrics["n_distinct"] <= MAX_FINGERPRINTS_FOR_THREE_SEGMENTS else 2
    )
    components = connected_components(
        _build_similarity_edges(fingerprints, max_distance, n_segments, block_size)
    )

    labelled = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_docs = labelled.groupBy("component").agg(F.min("first").alias("first"))
    canonical_by_fingerprint = skew_join(
        labelled.drop("first"), canonical_docs, ["component"]
    ).select("fingerprint", "first")
    grouped = skew_join(hashed_docs, canonical_by_fingerprint, ["fingerprint"])
    return grouped.selectExpr(
        *hashed_docs.columns,
        "first.doc_id AS component_id",
        "first.row_key = row_key AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **kwargs: int) -> DataFrame:
    """Keep one row of `docs` per `find_near_duplicates` group, choosing the smallest id and preserving all columns."""
    return apply_dedup_decisions(docs, find_near_duplicates(docs, **kwargs))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a 64-bit fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), 16, "0")
