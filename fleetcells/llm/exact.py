"""Exact deduplication using deterministic block IDs.

Texts are split into fixed-size blocks, which are sorted so that each distinct block gets its rank as an
integer ID. Adjacent IDs are then paired and ranked the same way, level by level, until each text is reduced
to a single ID. That ID and its level identify the text. Blocks are compared byte for byte, so different
texts never collide, and no task compares more than one block at a time.

The sort spreads identical blocks across partitions, so large duplicate groups need no special skew handling.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from fleetcells.functions.literals import typed_literal
from fleetcells.llm.batches import expand_group_indices, split_batches
from fleetcells.llm.corpus import (
    WHITE_SPACE,
    row_key,
    select_texts,
    apply_dedup_decisions,
)
from fleetcells.operators.joins import materialize_with_stats, skew_join
from fleetcells.runtime import materialize

BLOCK_BYTES = 2048

# Identifies a block's source row, which occurs `n_rows` times in the input, and its index (`place`) out of `n_blocks`.
_BLOCK_METADATA_SCHEMA = (
    "doc_id bigint, row_key struct<id: bigint, text_hash: bigint>, digest binary, n_rows bigint, "
    "n_blocks bigint, place bigint"
)


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into blocks. An empty text yields one block, and only the first block holds the digest."""
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        n_blocks = np.maximum(
            1,
            -(
                -pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
                // block_bytes
            ),
        )
        row_indices, block_indices = expand_group_indices(n_blocks)
        starts = (block_indices * block_bytes).tolist()
        blocks = [
            texts[row_idx][start : start + block_bytes]
            for row_idx, start in zip(row_indices.tolist(), starts)
        ]
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "row_key": batch["row_key"].take(row_indices),
            "digest": batch["digest"].take(
                pa.array(row_indices, mask=block_indices > 0)
            ),
            "n_rows": np.ones_like(block_indices),
            "n_blocks": n_blocks[row_indices],
            "place": block_indices,
            "block": pa.array(blocks, pa.binary()),
        }
        yield pa.record_batch(columns)


def _rank_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each block in a sorted partition with its dense `rank`.

    Only blocks with the partition's first or last `sort_key` can also appear in another partition. For each
    distinct such block, an extra row is emitted at the end with its rank and its bytes in `border`.
    """
    prev_block, n_distinct, first_key, boundary_rows = (
        pa.nulls(1, pa.binary()),
        0,
        None,
        {},
    )
    for batch in split_batches(batches, "block"):
        blocks, keys = batch["block"], batch["sort_key"].to_numpy()
        is_new = pc.not_equal(
            blocks, pa.concat_arrays([prev_block, blocks[:-1]])
        ).fill_null(True)
        is_new = is_new.to_numpy(zero_copy_only=False)
        ranks = n_distinct + np.cumsum(is_new) - 1
        prev_block = blocks[-1:]
        n_distinct = ranks[-1] + 1

        first_key = keys[0] if first_key is None else first_key
        boundary_rows = {
            key: boundary_rows.get(key, []) for key in (first_key, keys[-1])
        }
        for idx in np.flatnonzero(is_new & np.isin(keys, list(boundary_rows))):
            boundary_rows[keys[idx]].append(
                {"rank": ranks[idx], "border": blocks[idx].as_py()}
            )
        ranked = batch.drop_columns(["block", "sort_key"]).append_column(
            "rank", pa.array(ranks)
        )
        yield (
            ranked := ranked.append_column("border", pa.nulls(len(ranks), pa.binary()))
        )
    for rows in boundary_rows.values():
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema(field.with_nullable(True) for field in ranked.schema)
        )


def _assign_block_ids(blocks: DataFrame) -> tuple[DataFrame, bool]:
    """Replace each `block` with an integer ID (`name`) shared only by identical blocks.

    Also returns whether any text has more than one block. Blocks are sorted by a hash before their bytes,
    which keeps the range partitioner's sample small.
    """
    sorted_blocks = (
        blocks.withColumn("sort_key", xxhash64("block"))
        .repartitionByRange("sort_key", xxhash64("row_key", "place"))
        .sortWithinPartitions("sort_key", "block")
    )
    ranked = sorted_blocks.mapInArrow(
        _rank_within_partition, f"{_BLOCK_METADATA_SCHEMA}, rank bigint, border binary"
    )
    ranked = materialize(ranked.withColumn("task", spark_partition_id()))

    partition_stats = (
        ranked.groupBy("task").agg(F.max("rank") + 1, F.max("n_blocks")).collect()
    )
    distinct_counts = {
        partition: n_distinct for partition, n_distinct, _ in partition_stats
    }
    offsets = accumulate(
        (
            distinct_counts.get(partition, 0)
            for partition in range(max(distinct_counts, default=0))
        ),
        initial=0,
    )
    block_ids = ranked.withColumn(
        "name", get(typed_literal(list(offsets), "array<bigint>"), "task") + col("rank")
    )

    boundary_ids = (
        block_ids.filter("border IS NOT NULL")
        .groupBy("border")
        .agg(collect_list("name").alias("names"))
    )
    id_mapping = materialize_with_stats(
        boundary_ids.filter("size(names) > 1").selectExpr(
            "explode(names) AS name", "array_min(names) AS merged"
        )
    )
    merged = id_mapping.join_to(block_ids.filter("border IS NULL"), ["name"], "left")
    merged = merged.select(
        *blocks.drop("block").columns, coalesce("merged", "name").alias("name")
    )
    return merged, any(n_blocks > 1 for _, _, n_blocks in partition_stats)


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Build the next level's blocks from pairs of adjacent IDs. An unpaired trailing ID forms its own block."""
    return (
        block_ids.groupBy("doc_id", "row_key", expr("place div 2 AS pair"))
        .agg(
            F.max("digest").alias("digest"),
            expr("sum(n_rows) FILTER (WHERE place % 2 = 0) AS n_rows"),
            expr("(max(n_blocks) + 1) div 2 AS n_blocks"),
            expr(
                "binary(concat_ws(' ', max(name) FILTER (WHERE place % 2 = 0), max(name) FILTER (WHERE place % 2 = 1)))"
            ).alias("block"),
        )
        .selectExpr(
            "doc_id",
            "row_key",
            "digest",
            "n_rows",
            "n_blocks",
            "pair AS place",
            "block",
        )
    )


def compute_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Compute a text ID (`level`, `name`) for each distinct row, after collapsing whitespace runs to single spaces.

    Also returns `doc_id`, `row_key`, the normalized text's SHA-256 `digest` and the row's occurrence count `n_rows`.
    """
    # Skipping single spaces avoids most of the replacements.
    normalized_text = regexp_replace(
        "text", rf"(?!\x20[^\x20\x09-\x0D]){WHITE_SPACE}", " "
    ).cast("binary")
    texts = (
        select_texts(docs, row_key())
        .withColumn("text", normalized_text)
        .withColumn("digest", unhex(sha2("text", 256)))
    )
    blocks = texts.mapInArrow(
        partial(_split_into_blocks, block_bytes),
        f"{_BLOCK_METADATA_SCHEMA}, block binary",
    )
    ids_by_level = []
    for level in count():
        block_ids, has_more = _assign_block_ids(blocks)
        ids_by_level.append(
            block_ids.filter("n_blocks = 1").withColumn("level", lit(level))
        )
        if not has_more:
            break
        blocks = _pair_adjacent_blocks(block_ids.filter("n_blocks > 1"))
    grouped = reduce(DataFrame.union, ids_by_level).groupBy(
        "doc_id", "row_key", "digest", "level", "name"
    )
    return materialize(grouped.agg(F.sum("n_rows").alias("n_rows")))


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each row's `kept` flag, with the minimum ID (`keep_id`) and `group_size` of its duplicate group.

    Also returns `doc_id`, `row_key` and `text_sha256`. Texts are normalized as in `compute_text_ids`, so leading
    and trailing whitespace is significant; null and empty texts are equal. Exactly one row per group is kept, even
    among identical rows, and rows with a non-null ID take precedence. Other columns are ignored.
    """
    text_ids = compute_text_ids(docs, block_bytes)
    groups = text_ids.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"),
        expr("min_by(row_key, struct(doc_id IS NULL, row_key)) AS keep_key"),
        F.sum("n_rows").alias("group_size"),
    )
    exploded = skew_join(text_ids, groups, ["level", "name"]).withColumn(
        "copy", expr("explode(sequence(1, n_rows))")
    )
    return exploded.selectExpr(
        "doc_id",
        "row_key",
        "keep_id",
        "group_size",
        "row_key = keep_key AND copy = 1 AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate `docs` using `find_exact_duplicates`, preserving all columns and the original text."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs, block_bytes))
