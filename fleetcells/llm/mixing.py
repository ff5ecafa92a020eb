"""Weighted source mixing using Sainte-Laguë apportionment.

A mix is a sequence of blocks with a fixed word count. Each source's fractional block quota is divided by
1, 3, 5, ..., and blocks are allocated in descending order of these quotients across all sources. Every prefix
of the sequence is itself a proportional allocation, so splitting it into shards gives each shard integer
quotas. Content is assigned afterwards: each source's documents are concatenated in seeded random order and
split into blocks starting at a seeded offset, wrapping around as needed to upsample the source.

Sources, blocks and documents are never collected to the driver, and offsets within a source are computed in slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fleetcells.functions.literals import typed_literal, lookup_value
from fleetcells.llm.corpus import (
    WORD,
    document_id,
    row_key,
    text_or_empty,
    join_decisions,
)
from fleetcells.operators.joins import materialize_with_stats
from fleetcells.operators.ordered import with_row_number, with_running_aggregates
from fleetcells.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Either a mapping keyed by source name (`None` for a null source), or a sequence cycled over the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]

WEIGHT_CYCLE = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
SEED = 42
# Minimum average number of blocks per source. The block size shrinks to meet it, so rounding doesn't distort the weights.
MIN_MEAN_BLOCKS = 200

_QUOTIENTS_PER_ROW = 1024


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan at the source, shard, block and document levels.

    - `sources`: `source`, `source_size`, `weight` and the `target` word count.
    - `quotas`: the number of blocks (`n_blocks`) per `shard` and `source`.
    - `pieces`: the word spans (`doc_id`, `first_word`, `n_words`) that make up the block at each `shard` and `slot`.
    - `documents`: one row per input row, with `doc_id`, `row_key`, `source`, `size`, `source_size`, `target`, the
      number of words sampled (`taken`) and the number of times its middle word is sampled (`n_copies`).
    """

    block_words: int
    sources: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame


def _source_weight(weights: Weights) -> Column:
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        mapped_weight = lookup_value(
            "source",
            {name: weight for name, weight in weights.items() if name is not None},
            "double",
        )
        return when(isnull("source"), float(weights.get(None, 0))).otherwise(
            zeroifnull(mapped_weight)
        )
    return get(
        typed_literal(list(weights), "array<double>"),
        ((col("source_no") - 1) % len(weights)).cast("int"),
    )


def _with_targets(sources: DataFrame, budget: float, total_weight: float) -> DataFrame:
    """Add a `target` column that allocates `budget` in proportion to `weight`, up to each source's `cap`.

    Uses water-filling: as the words per unit of weight increase, sources saturate in order of `cap / weight`.
    Each source's candidate level assumes that only the preceding sources are saturated. No candidate exceeds
    the true level, so their maximum is the solution.
    """
    running_totals = with_running_aggregates(
        sources.filter("weight > 0"),
        [],
        [col("cap") / col("weight"), "source_no"],
        sums={"full_words": col("cap"), "full_weight": col("weight")},
    )
    words_per_weight = try_divide(
        budget - col("full_words"), total_weight - col("full_weight")
    )
    words_per_weight = running_totals.agg(F.max(words_per_weight)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(col("cap").cast("double"), col("weight") * words_per_weight)
    )


def _apportion_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Allocate blocks to sources, returning each block's per-source index (`block_no`) and global position (`seat`).

    For a source at its cap, a partial final block counts as a whole block in its quota.
    """
    max_blocks = ceil(col("cap") / block_words)
    quota = when(col("target") < col("cap"), col("target") / block_words).otherwise(
        max_blocks
    )
    quotas = sources.select(
        "source_no", "source", quota.alias("claim"), max_blocks.alias("most")
    ).filter("claim > 0")
    n_sources, total_quota = quotas.agg(count("*"), zeroifnull(F.sum("claim"))).first()
    n_blocks = round(total_quota)

    # A source's allocation is bounded by its proportional share of `n_blocks + n_sources` blocks.
    n_quotients = least(
        "most", ceil(col("claim") * ((n_blocks + n_sources) / (total_quota or 1)))
    )
    quotients = (
        quotas.withColumn("last", n_quotients - 1)
        .withColumn("first", expr(f"explode(sequence(0, last, {_QUOTIENTS_PER_ROW}))"))
        .repartition(get_shuffle_partitions(sources.sparkSession), "source_no", "first")
        .withColumn(
            "block_no",
            expr(
                f"explode(sequence(first, least(last, first + {_QUOTIENTS_PER_ROW} - 1)))"
            ),
        )
        .selectExpr(
            "source_no", "source", "block_no", "claim / (2 * block_no + 1) AS quotient"
        )
    )
    ranked = with_row_number(quotients, [], [desc("quotient"), "source_no"])
    return ranked.filter(col("pos") <= n_blocks).selectExpr(
        "source_no", "source", "block_no", "pos - 1 AS seat"
    )


def _split_into_blocks(
    doc_offsets: DataFrame, block_words: int, max_repeats: int, seed: int
) -> DataFrame:
    """Split documents at block boundaries, returning every candidate word span with its `block_no`."""
    return (
        doc_offsets.filter("size > 0")
        .withColumn("lap", explode(sequence(lit(0), lit(max_repeats))))
        .withColumn(
            "origin",
            expr(
                f"start + lap * source_size - pmod(xxhash64(source, {seed}L), source_size)"
            ),
        )
        .withColumns(
            {
                "low": expr("greatest(origin, 0)"),
                "high": expr("least(origin + size, cap)"),
            }
        )
        .filter("low < high")
        .withColumn(
            "block_no",
            expr(
                f"explode(sequence(low div {block_words}, (high - 1) div {block_words}))"
            ),
        )
        .withColumn("low", expr(f"greatest(low, block_no * {block_words})"))
        .withColumn("high", expr(f"least(high, (block_no + 1) * {block_words})"))
        .withColumns(
            {"first_word": expr("low - origin"), "n_words": expr("high - low")}
        )
        .select(
            "source_no", "block_no", "doc_id", "start", "size", "first_word", "n_words"
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = SEED,
) -> MixPlan:
    """Plan a mix of `share` times the total word count of `docs`, weighting each `source` by `weights`.

    No word is sampled more than `max_repeats` times; a capped source's shortfall is redistributed to the others.
    The result is deterministic for the same rows and `seed`, regardless of partitioning.

    Documents with a null source form one extra source, ordered last. Sources without a weight and null or empty
    texts contribute nothing. Duplicate rows and rows with a null ID count as separate documents. Ties between
    quotients are broken by ascending source name. Other columns are ignored.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("bigint").alias("size")
    doc_sizes = materialize(
        docs.select(document_id(), row_key(), col("source").cast("string"), word_count)
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, totals = materialize_with_metrics(
        with_row_number(sources, [], [asc_nulls_last("source")])
        .selectExpr(
            "pos AS source_no",
            "source",
            "source_size",
            f"source_size * {max_repeats} AS cap",
        )
        .withColumn("weight", _source_weight(weights)),
        n_sources=count("*"),
        n_words=zeroifnull(F.sum("source_size")),
        weight=zeroifnull(F.sum("weight")),
    )
    budget = share * totals["n_words"]
    block_words = max(
        1, min(block_words, int(budget / (MIN_MEAN_BLOCKS * totals["n_sources"] or 1)))
    )
    sources = _with_targets(sources, budget, totals["weight"])
    allocations = _apportion_blocks(sources, block_words).withColumns(
        {
            "shard": expr(f"seat div {shard_blocks}"),
            "slot": expr(f"seat % {shard_blocks}"),
        }
    )

    join_keys = {
        "has_source": isnotnull("source"),
        "source_name": coalesce("source", lit("")),
    }
    source_lookup = materialize_with_stats(
        sources.withColumns(join_keys).drop("source")
    )
    joined = source_lookup.join_to(doc_sizes.withColumns(join_keys), list(join_keys))
    seeded_order = [xxhash64("row_key", lit(seed)), "row_key"]
    doc_offsets = materialize(
        with_running_aggregates(
            joined, ["source_no"], seeded_order, sums={"start": col("size")}
        )
    )
    spans = _split_into_blocks(doc_offsets, block_words, max_repeats, seed).join(
        allocations, ["source_no", "block_no"]
    )

    sample_counts = spans.groupBy("source_no", "start").agg(
        F.sum("n_words").alias("taken"),
        count_if(expr("size div 2 - first_word BETWEEN 0 AND n_words - 1")).alias(
            "n_copies"
        ),
    )
    documents = doc_offsets.filter("size > 0").join(
        sample_counts, ["source_no", "start"], "left"
    )
    documents = documents.unionByName(
        doc_offsets.filter("size = 0"), allowMissingColumns=True
    )
    documents = documents.fillna(0, ["taken", "n_copies"])
    return MixPlan(
        block_words,
        sources.select("source", "source_size", "weight", "target"),
        allocations.groupBy("shard", "source").agg(count("*").alias("n_blocks")),
        spans.select("shard", "slot", "source", "doc_id", "first_word", "n_words"),
        documents.select(
            "doc_id",
            "row_key",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "n_copies",
        ),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Resample `docs` according to `plan`, emitting each whole row `n_copies` times with all its columns.

    Rounding to whole rows affects only the two documents at the ends of each source's sampled range, as no others
    are partially sampled. Duplicate rows are indistinguishable, so each gets their rounded mean number of copies.
    """
    copy_counts = plan.documents.groupBy("row_key").agg(
        F.round(avg("n_copies")).cast("int").alias("n_copies")
    )
    sampled_docs = join_decisions(docs, copy_counts.filter("n_copies > 0"), "inner")
    return sampled_docs.select(
        "document", expr("explode(sequence(1, n_copies))")
    ).select("document.*")
