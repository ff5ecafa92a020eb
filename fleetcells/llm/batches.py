"""Helpers for Arrow text batches within a task: splitting by size and word tokenization."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Processing text takes tens of times its size in memory, so tasks handle about this many bytes at a time.
BATCH_BYTES = 1 << 20
_NGRAMS_PER_CHUNK = 1 << 16
_SPACE = 0x20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `BATCH_BYTES` in `column`. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 256
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // BATCH_BYTES, return_index=True
        )
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


class WordBatch:
    """A batch of texts split into words on ASCII whitespace, with words indexed across the whole batch.

    `joined` holds each word in UTF-8 followed by one space, and `starts` holds their byte offsets. The words of
    text `i` have indices from `bounds[i]` up to, but excluding, `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        raw = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
        in_word = (raw != _SPACE) & ((raw < 0x09) | (raw > 0x0D))
        text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self.bounds = np.searchsorted(
            np.flatnonzero(in_word[1:] & ~in_word[:-1]), text_starts
        )
        self.counts = np.diff(self.bounds)

        keep_mask = in_word[1:] | in_word[:-1]
        joined = raw[1:][keep_mask]
        ends = np.flatnonzero(~in_word[1:][keep_mask])
        joined[ends] = _SPACE
        self.joined = joined.tobytes()
        self.starts = np.concatenate(([0], ends + 1))

    def runs(
        self, start_indices: np.ndarray, n_words: int | np.ndarray
    ) -> Iterator[bytes]:
        """Yield the n-gram of `n_words` words at each of `start_indices`, joined by single spaces."""
        starts = self.starts[start_indices]
        ends = self.starts[start_indices + n_words] - 1
        for offset in range(0, len(start_indices), _NGRAMS_PER_CHUNK):
            chunk = slice(offset, offset + _NGRAMS_PER_CHUNK)
            yield from [
                self.joined[start:end]
                for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
            ]
