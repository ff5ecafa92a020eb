"""Substring deduplication: remove passages seen in earlier documents, using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions can be shifted into
it by the same small offset. Two identical windows therefore always share an *anchor*: a shorter n-gram
that starts at a cover position in both documents. Only anchors are compared across the whole corpus.
Shared anchors are then expanded to their enclosing windows, and only those windows are compared.

Texts are shuffled once, into shards of bounded size. In each of the two comparisons, a shard sends its
distinct digests to buckets and receives one flag per digest. This limits skew: even a passage in a third
of the corpus reaches its bucket only once per shard, and no document pairs are ever generated.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from fleetcells.llm.batches import WordBatch, expand_group_indices
from fleetcells.llm.corpus import select_texts
from fleetcells.runtime import get_shuffle_partitions

WINDOW_WORDS = 13
PERIOD = 7
SHARD_BYTES = 4 << 20

# A digest's leading bytes determine its bucket, so they are omitted from the request.
_PARTITION_KEY_BYTES = 4
_NO_ID = np.iinfo(np.int64).max

_REQUEST_SCHEMA = (
    "asker bigint, bucket bigint, n_keys int, keys binary, first_docs array<bigint>"
)
_RESPONSE_SCHEMA = "asker bigint, bucket bigint, flags array<boolean>"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word: bigint, n_words: bigint>>"
)


def difference_cover(period: int) -> list[int]:
    """Return a small set of residues whose differences cover all residues modulo `period`; minimal for short periods."""
    step = math.isqrt(period - 1) + 1
    fallback_cover = sorted(
        {
            *range(step),
            *(multiple % period for multiple in range(0, period + step, step)),
        }
    )
    for size in range(len(fallback_cover) - 1 if period <= 21 else 0):
        for residues in combinations(range(1, period), size):
            cover = [0, *residues]
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    return fallback_cover


def _deduplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row of 32-bit integers, in key order, and each row's dense rank."""
    order = np.lexsort(keys.T[::-1])
    sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = (sorted_keys[1:] != sorted_keys[:-1]).any(axis=1)
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(is_first) - 1
    return order[is_first], rank


class _NgramDigests:
    """A shard's fixed-length n-grams, with sorted distinct digests (`keys`) and their earliest ids (`first_docs`)."""

    def __init__(
        self,
        words: WordBatch,
        starts: np.ndarray,
        length: int,
        doc_ids: np.ndarray,
        digest: Callable,
    ) -> None:
        digests = np.fromiter(
            map(digest, words.runs(starts, length)), f"S{len(digest(b''))}", len(starts)
        )
        digests = digests.view("<u4").reshape(
            len(starts), digests.itemsize // _PARTITION_KEY_BYTES
        )
        first_idx, self.key_of_run = _deduplicate_keys(digests)
        self.first, self.docs = starts, doc_ids
        self.keys = digests[first_idx]
        self.first_docs = doc_ids[first_idx]

    def follows_another_document(self) -> np.ndarray:
        """Return a mask of the n-grams that also occur in an earlier document in the shard."""
        return self.docs > self.first_docs[self.key_of_run]


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side steps of the search. Each step sorts its shard so that key indices are consistent across steps."""

    window: int
    period: int
    cover: list[int]
    n_buckets: int

    def _open(self, shard: pa.Table) -> tuple[pa.Table, WordBatch, np.ndarray]:
        shard = shard.sort_by("doc_id")
        return (
            shard,
            WordBatch(shard["text"]),
            shard["doc_id"].fill_null(_NO_ID).to_numpy(),
        )

    def _anchors(self, words: WordBatch, doc_ids: np.ndarray) -> _NgramDigests:
        length = self.window - self.period + 1
        text_idx, positions = expand_group_indices(
            np.where(words.counts >= self.window, words.counts - length + 1, 0)
        )
        in_cover = np.isin(positions % self.period, self.cover)
        text_idx = text_idx[in_cover]
        positions = positions[in_cover]
        return _NgramDigests(
            words,
            words.bounds[text_idx] + positions,
            length,
            doc_ids[text_idx],
            xxhash.xxh3_64_digest,
        )

    def _windows(
        self, words: WordBatch, doc_ids: np.ndarray, is_shared: np.ndarray
    ) -> _NgramDigests:
        """Expand the anchors shared with another shard or document to the windows that contain them."""
        anchors = self._anchors(words, doc_ids)
        is_shared[anchors.key_of_run[anchors.follows_another_document()]] = True
        shared_starts = anchors.first[is_shared[anchors.key_of_run]]
        text_idx = np.searchsorted(words.bounds, shared_starts, side="right") - 1
        min_starts = np.maximum(shared_starts - self.period + 1, words.bounds[text_idx])
        max_starts = np.minimum(shared_starts, words.bounds[text_idx + 1] - self.window)
        window_starts = np.flatnonzero(
            _build_coverage_mask(min_starts, max_starts + 1, words.bounds[-1])
        )
        text_idx = np.searchsorted(words.bounds, window_starts, side="right") - 1
        return _NgramDigests(
            words, window_starts, self.window, doc_ids[text_idx], xxhash.xxh3_128_digest
        )

    def _questions(
        self, shard: pa.Table, keys: np.ndarray, first_docs: np.ndarray | None = None
    ) -> pa.Table:
        """Build one request row per bucket, holding its contiguous slice of the sorted `keys`."""
        buckets, starts = np.unique(
            keys[:, 0].astype(np.int64) * self.n_buckets >> 32, return_index=True
        )
        slices = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
        doc_ids = [
            None if first_docs is None else first_docs[key_slice]
            for key_slice in slices
        ]
        columns = {
            "asker": pa.repeat(shard["shard"][0], len(slices)),
            "bucket": buckets,
            "n_keys": pa.array(
                [key_slice.stop - key_slice.start for key_slice in slices], pa.int32()
            ),
            "keys": pa.array(
                [keys[key_slice, 1:].tobytes() for key_slice in slices], pa.binary()
            ),
            "first_docs": pa.array(doc_ids, pa.list_(pa.int64())),
        }
        return pa.table(columns)

    def ask_about_anchors(self, shard: pa.Table) -> pa.Table:
        shard, words, doc_ids = self._open(shard)
        return self._questions(shard, self._anchors(words, doc_ids).keys)

    def ask_about_windows(
        self, shard: pa.Table, anchor_responses: pa.Table
    ) -> pa.Table:
        shard, words, doc_ids = self._open(shard)
        windows = self._windows(words, doc_ids, _extract_flags(anchor_responses))
        return self._questions(shard, windows.keys, windows.first_docs)

    def remove(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        shard, words, doc_ids = self._open(shard)
        is_window_response = responses["is_on_windows"].to_numpy()
        windows = self._windows(
            words, doc_ids, _extract_flags(responses.filter(~is_window_response))
        )
        is_duplicate = (
            _extract_flags(responses.filter(is_window_response))[windows.key_of_run]
            | windows.follows_another_document()
        )
        starts = windows.first[is_duplicate]
        return _remove_words(
            shard["doc_id"],
            words,
            _build_coverage_mask(starts, starts + self.window, words.bounds[-1]),
        )


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any [start, end) interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _extract_flags(responses: pa.Table) -> np.ndarray:
    """Return a shard's response flags in key order."""
    return (
        responses.sort_by("bucket")["flags"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False, writable=True)
    )


def _rank_keys(questions: pa.Table) -> np.ndarray:
    keys = np.frombuffer(b"".join(questions["keys"].to_pylist()), "<u4")
    return _deduplicate_keys(keys.reshape(questions["n_keys"].to_numpy().sum(), -1))[1]


def _build_responses(questions: pa.Table, flags: np.ndarray) -> pa.Table:
    offsets = pa.array([0, *np.cumsum(questions["n_keys"].to_numpy())], pa.int32())
    return questions.select(["asker", "bucket"]).append_column(
        "flags", pa.ListArray.from_arrays(offsets, flags)
    )


def _flag_duplicate_keys(questions: pa.Table) -> pa.Table:
    rank = _rank_keys(questions)
    return _build_responses(questions, np.bincount(rank)[rank] > 1)


def _flag_keys_in_earlier_docs(questions: pa.Table) -> pa.Table:
    rank = _rank_keys(questions)
    doc_ids = questions["first_docs"].combine_chunks().flatten().to_numpy()
    min_doc_ids = np.full(len(rank), _NO_ID)
    np.minimum.at(min_doc_ids, rank, doc_ids)
    return _build_responses(questions, min_doc_ids[rank] < doc_ids)


def _remove_words(
    doc_ids: pa.ChunkedArray, words: WordBatch, is_removed: np.ndarray
) -> pa.Table:
    texts, spans = [], []
    for start, end in pairwise(words.bounds.tolist()):
        boundaries = np.flatnonzero(
            np.diff(is_removed[start:end], prepend=False, append=False)
        )
        retained_ranges = (
            words.starts[np.concatenate(([start], start + boundaries, [end]))]
            .reshape(-1, 2)
            .tolist()
        )
        texts.append(b"".join(words.joined[a:b] for a, b in retained_ranges)[:-1])
        spans.append([(a, b - a) for a, b in boundaries.reshape(-1, 2).tolist()])
    columns = {
        "doc_id": doc_ids,
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": pa.array(
            [sum(length for _, length in removed) for removed in spans], pa.int64()
        ),
        "removed": pa.array(
            spans,
            pa.list_(pa.struct({"first_word": pa.int64(), "n_words": pa.int64()})),
        ),
    }
    return pa.table(columns)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    period: int = PERIOD,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns `doc_id`, the remaining words joined by spaces as `text`, `n_words`, `n_removed` and the `removed`
    spans in zero-based word offsets. Sequences are matched on the original input using 128-bit digests. A longer
    `period` gives fewer but shorter anchors; neither it nor `shard_bytes` affects the result.

    No words are removed from null, empty or short texts. Repeats within a text or under the same id are kept, so
    duplicate rows get identical results. Null ids rank after all non-null ids. Other columns are ignored.
    """
    if not 1 <= period <= window:
        raise ValueError(
            f"the period must be between 1 and the window's {window} words"
        )
    texts = select_texts(docs)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    n_shards = max(n_partitions, math.ceil(n_bytes / shard_bytes))
    search = _PassageSearch(window, period, difference_cover(period), n_shards)

    def process_requests(
        questions: DataFrame, flag_keys: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        return (
            questions.repartition(n_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(flag_keys, _RESPONSE_SCHEMA)
        )

    shard_id = pmod(xxhash64("doc_id", "text"), lit(n_shards))
    shards = (
        texts.withColumn("shard", shard_id)
        .repartition(n_partitions, "shard")
        .groupBy("shard")
    )
    anchor_responses = process_requests(
        shards.applyInArrow(
            lambda shard: search.ask_about_anchors(shard), _REQUEST_SCHEMA
        ),
        _flag_duplicate_keys,
    )
    anchor_responses = anchor_responses.repartition(n_partitions, "asker")
    shards_with_anchors = shards.cogroup(anchor_responses.groupBy("asker"))
    window_requests = shards_with_anchors.applyInArrow(
        lambda shard, responses: search.ask_about_windows(shard, responses),
        _REQUEST_SCHEMA,
    )
    window_responses = process_requests(window_requests, _flag_keys_in_earlier_docs)
    all_responses = anchor_responses.selectExpr("*", "false AS is_on_windows").union(
        window_responses.selectExpr("*", "true")
    )
    return shards.cogroup(all_responses.groupBy("asker")).applyInArrow(
        lambda shard, responses: search.remove(shard, responses), _RESULT_SCHEMA
    )
