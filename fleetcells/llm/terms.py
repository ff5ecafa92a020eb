"""Term features for the text quality model. Each word contributes terms from four feature groups.

- Word shape: the character classes of its first character and its last two.
- Word length.
- Repeat distance: the distance to the previous occurrence of the same word and of the same trigram.
- Word identity, via feature hashing.
"""

import string
from functools import reduce

import numpy as np
import pyarrow as pa

from fleetcells.llm.batches import WordBatch, expand_group_indices

N_TERMS = 1024

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()-",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_N_SHAPES = _N_CHAR_CLASSES**3
_N_LENGTHS = 32
_N_DISTANCES = 8
_LENGTH_TERMS_OFFSET = _N_SHAPES
_REPEAT_TERMS_OFFSET = _LENGTH_TERMS_OFFSET + _N_LENGTHS
_WORD_TERMS_OFFSET = _REPEAT_TERMS_OFFSET + 2 * _N_DISTANCES
# Down-weight hashed word features: they are numerous and mostly capture language and topic.
_WORD_WEIGHT = 0.3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_char_class_table() -> np.ndarray:
    """Map bytes to character classes. Non-ASCII is lowercase; ASCII not in `_CHAR_CLASSES` gets an extra class."""
    class_table = np.where(np.arange(256) < 128, len(_CHAR_CLASSES), 0)
    for class_id, characters in enumerate(_CHAR_CLASSES):
        class_table[list(characters.encode())] = class_id
    return class_table


def _mix_hashes(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 32) ^ more) * _HASH_MULTIPLIER


def _hash_words(buffer: bytes, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    byte_windows = np.ndarray(len(buffer), "<u8", buffer + bytes(8), strides=(1,))
    lengths = (last - first + 1).astype(np.uint64)
    word_mask = ~np.uint64(0) >> (64 - 8 * np.minimum(lengths, 8))
    prefix, suffix = (
        byte_windows[offsets] & word_mask
        for offsets in (first, np.maximum(first, last - 7))
    )
    return reduce(_mix_hashes, (prefix, suffix, lengths), lengths)


def _bucket_repeat_distances(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Bucket each hash by distance to its previous occurrence in the same text. First occurrences get bucket 0."""
    sorted_keys = np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64))
    order = (sorted_keys & 0xFFFFFFFF).astype(np.int64)
    is_repeat = (np.diff(sorted_keys >> 32) == 0) & (np.diff(text_ids[order]) == 0)
    buckets = np.zeros(len(hashes), np.int64)
    buckets[order[1:][is_repeat]] = 1 + np.searchsorted(
        4 ** np.arange(_N_DISTANCES - 2), np.diff(order)[is_repeat]
    )
    return buckets


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's relative frequency per text, or zeros for a text with no words."""
    words = WordBatch(texts)
    text_ids, positions = expand_group_indices(words.counts)
    first = words.starts[:-1]
    last = words.starts[1:] - 2
    characters = np.frombuffer(words.joined, np.uint8)
    class_table = _build_char_class_table()
    word_shapes = [
        class_table[characters[offsets]]
        for offsets in (first, np.maximum(first, last - 1), last)
    ]

    hashes = _hash_words(words.joined, first, last)
    trigram_hashes = reduce(
        _mix_hashes,
        (np.roll(hashes, lag) * (positions >= lag) for lag in (1, 2)),
        hashes,
    )

    terms = (
        np.ravel_multi_index(word_shapes, (_N_CHAR_CLASSES,) * 3),
        _LENGTH_TERMS_OFFSET + np.minimum(last - first, _N_LENGTHS - 1),
        _REPEAT_TERMS_OFFSET + _bucket_repeat_distances(hashes, text_ids),
        _REPEAT_TERMS_OFFSET
        + _N_DISTANCES
        + _bucket_repeat_distances(trigram_hashes, text_ids),
        _WORD_TERMS_OFFSET
        + ((hashes >> 32) % (N_TERMS - _WORD_TERMS_OFFSET)).astype(np.int64),
    )
    flat_indices = np.concatenate([text_ids * N_TERMS + term for term in terms])
    counts = np.bincount(flat_indices, minlength=len(texts) * N_TERMS).reshape(
        -1, N_TERMS
    )
    frequencies = np.sqrt(counts / np.maximum(words.counts, 1)[:, None]).astype(
        np.float32
    )
    frequencies[:, _WORD_TERMS_OFFSET:] *= _WORD_WEIGHT
    return frequencies
