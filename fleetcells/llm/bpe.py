"""Backtracking byte-level BPE that encodes each pre-tokenized piece without applying its merges.

Of all possible tokenizations of a piece, BPE produces the only one in which every adjacent pair is
*compatible*: encoding the pair's bytes on their own gives the same two tokens. The encoder greedily takes
the longest token at each position and backtracks to shorter ones when a pair is incompatible. Only one
such tokenization reaches any position, so no position is visited twice and encoding takes linear time.
"""

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from fleetcells.llm.batches import counts_to_offsets, split_batches
from fleetcells.llm.corpus import document_id, select_valid_texts

FOLDER_VARIABLE = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern that the merges in `RANKS_FILE` were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BEYOND_LATIN = re.compile(r"[^\x00-\u024F]")
# A full piece cache uses about 25 MB.
_MEMO_ENTRIES = 170_000
# Longer pieces rarely repeat, and caching them would make memory use unbounded.
_MEMO_PIECE_CHARACTERS = 32
# Base for packing a token pair into one integer cache key: a prime larger than any vocabulary size.
_PAIR_BASE = 16_769_023


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token in merge rank order, and the pre-tokenization pattern."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if sorted(self.tokens[:256]) != [bytes([byte]) for byte in range(256)]:
            raise ValueError(
                "a byte-level vocabulary must begin with the 256 single bytes"
            )


def read_vocabulary(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a file with one Base64 token and its rank per line. Defaults to `RANKS_FILE` in `$TOKENIZER_DIR`.

    A path without a scheme is read locally on the driver; executors never open it.
    """
    path = path or os.path.join(os.environ[FOLDER_VARIABLE], RANKS_FILE)
    if "://" in path:
        content = spark.read.format("binaryFile").load(path).first()["content"]
    else:
        with open(path, "rb") as file:
            content = file.read()
    fields = content.split()
    tokens = {
        int(rank): base64.b64decode(token)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} must count up from 0")
    return Vocabulary(tuple(tokens[rank] for rank in range(len(tokens))), pattern)


class _BoundedCache(dict):
    """Memoizes a one-argument function. If `max_key_length` is set, longer keys are not cached.

    When full, it evicts the newest half of its entries, since frequent keys tend to be inserted early.
    """

    def __init__(
        self, function: Callable[[Any], Any], max_key_length: int | None = None
    ) -> None:
        super().__init__()
        self._function = function
        self._max_length = max_key_length

    def __missing__(self, key: Any) -> Any:
        result = self._function(key)
        if self._max_length and len(key) > self._max_length:
            return result
        if len(self) >= _MEMO_ENTRIES:
            for _ in range(_MEMO_ENTRIES // 2):
                self.popitem()
        self[key] = result
        return result


def _is_too_new(character: str) -> bool:
    """Return whether a character is alphanumeric in `regex` but not in Arrow, whose older Unicode matches tiktoken."""
    return (
        bool(regex.match(r"[\p{L}\p{N}]", character))
        and not pc.utf8_is_alnum(character).as_py()
    )


class Encoder:
    """Encodes text as token ids. Bytes are stored as Latin-1 characters because the automaton only matches strings."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pattern = regex.compile(vocabulary.pattern)
        self._is_too_new = _BoundedCache(_is_too_new)
        self._spellings = [token.decode("latin-1") for token in vocabulary.tokens]
        self._ranks = {
            token_str: rank for rank, token_str in enumerate(self._spellings)
        }
        self._halves = _BoundedCache(self._last_merge)
        self._shorter = [
            self._longest_prefix(token_str) for token_str in self._spellings
        ]
        self._lengths = [len(token_str) for token_str in self._spellings]
        # Store tokens reversed: the automaton reports where a match ends, but the encoder needs where it starts.
        self._automaton = ahocorasick.Automaton()
        for token_str, rank in self._ranks.items():
            if self._halves[rank]:
                self._automaton.add_word(token_str[::-1], rank)
        self._automaton.make_automaton()
        self._fits = _BoundedCache(
            lambda pair: self._compatible(
                *divmod(pair, _PAIR_BASE), len(self._spellings)
            )
        )
        self._encoded = _BoundedCache(self._encode_piece, _MEMO_PIECE_CHARACTERS)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._encoded.__getitem__, self._pieces_of(text))), np.int32
        )

    def _pieces_of(self, text: str) -> list[str]:
        """Pre-tokenize text, treating letters and numbers newer than tiktoken's Unicode tables as unassigned."""
        non_latin_chars = set() if text.isascii() else set(_BEYOND_LATIN.findall(text))
        new_code_points = [
            ord(character)
            for character in non_latin_chars
            if self._is_too_new[character]
        ]
        if not new_code_points:
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(
            text.translate(dict.fromkeys(new_code_points, "\N{REPLACEMENT CHARACTER}"))
        )
        return [text[match.start() : match.end()] for match in matches]

    def _longest_prefix(self, token_str: str) -> int | None:
        prefixes = (
            self._ranks.get(token_str[:length])
            for length in range(len(token_str) - 1, 0, -1)
        )
        return next(
            (token for token in prefixes if token is not None and self._halves[token]),
            None,
        )

    def _last_merge(self, token: int) -> tuple[int, int] | None:
        """Return the pair that merges into `token`, `(token, token)` for a single byte, or None if unreachable."""
        token_str = self._spellings[token]
        if len(token_str) == 1:
            return token, token
        for split_pos in range(1, len(token_str)):
            pair = self._ranks.get(token_str[:split_pos], token), self._ranks.get(
                token_str[split_pos:], token
            )
            if all(
                part < token and self._halves[part] for part in pair
            ) and self._compatible(*pair, token):
                return pair
        return None

    def _compatible(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge ranked below `rank_limit` would cross the boundary between two tokens.

        Undoes their merges in reverse order. At each step, the two parts at the boundary must not have been
        mergeable before another merge consumed one of them. Ties in rank go to the leftmost merge.
        """
        while (
            self._ranks.get(self._spellings[left] + self._spellings[right], rank_limit)
            >= rank_limit
        ):
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def _encode_piece(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        if latin1_piece in self._ranks:
            return array("i", [self._ranks[latin1_piece]]).tobytes()
        # Indexed by the number of bytes after a position. At each position, the longest match is reported first.
        longest_matches = [None] * len(latin1_piece)
        for pos, token in self._automaton.iter(latin1_piece[::-1]):
            if longest_matches[pos] is None:
                longest_matches[pos] = token

        is_compatible = self._fits
        lengths = self._lengths
        longest_prefixes = self._shorter
        tokens, pos = [], len(latin1_piece) - 1
        token = longest_matches[pos]
        while pos >= 0:
            if token is None:
                last_token = tokens.pop()
                pos = pos + lengths[last_token]
                token = longest_prefixes[last_token]
            elif not tokens or is_compatible[tokens[-1] * _PAIR_BASE + token]:
                tokens.append(token)
                pos -= lengths[token]
                token = longest_matches[pos]
            else:
                token = longest_prefixes[token]
        return array("i", tokens).tobytes()


def _encode_batches(
    shared: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        # Python workers reuse broadcast values across tasks, so the encoder and its caches are reused too.
        if "encoder" not in shared:
            shared["encoder"] = Encoder(Vocabulary(**shared))
        ids = [shared["encoder"].encode(text) for text in batch["text"].to_pylist()]
        offsets = counts_to_offsets(
            np.array([len(token_ids) for token_ids in ids])
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(offsets, np.concat(ids)),
            }
        )


def _decode_batches(
    shared: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens = pa.array(shared["tokens"], pa.binary())
    for batch in batches:
        ids = batch["ids"].flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
        )
        offsets = counts_to_offsets(
            pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        ).astype(np.int32)
        yield batch.append_column(
            "decoded",
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, tokens.take(valid_ids)), b""
            ),
        )


def _map_with_vocabulary(
    rows: DataFrame, vocabulary: Vocabulary, steps: list[Callable], schema: str
) -> DataFrame:
    vocab_broadcast = rows.sparkSession.sparkContext.broadcast(
        {"tokens": vocabulary.tokens, "pattern": vocabulary.pattern}
    )

    def apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(vocab_broadcast.value, batches)
        return batches

    return rows.mapInArrow(apply_steps, schema)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, without a shuffle.

    Special tokens are encoded as ordinary text. Null and empty texts produce an empty list. Null document ids
    and duplicate rows pass through, and other columns are ignored.
    """
    return _map_with_vocabulary(
        select_valid_texts(docs),
        vocabulary,
        [_encode_batches],
        "doc_id bigint, ids array<int>",
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id`, `ids` and `decoded` bytes (empty for a null list, null if any id is unknown)."""
    ids_df = rows.select(document_id(), rows["ids"].cast("array<int>"))
    return _map_with_vocabulary(
        ids_df,
        vocabulary,
        [_decode_batches],
        "doc_id bigint, ids array<int>, decoded binary",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode each document, using one Python worker per task instead of two."""
    steps = [_encode_batches, _decode_batches]
    return _map_with_vocabulary(
        select_valid_texts(docs),
        vocabulary,
        steps,
        "doc_id bigint, ids array<int>, decoded binary",
    )
