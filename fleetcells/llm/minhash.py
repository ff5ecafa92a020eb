"""Document fingerprints by one-permutation MinHash, in SQL expressions alone.

Each word shingle is hashed once. The hash's high bits choose a bin, and each bin keeps its least hash
(Li, Owen and Zhang 2012). An empty bin borrows from the first filled one in a probe sequence of its own,
which is the same for every text (optimal densification, Shrivastava 2017). Only a few low bits of each
bin are stored, and the matches that this gives by chance are corrected for (Li and König 2010).

A fingerprint is computed within its row, so nothing is shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    expr,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetcells.llm.corpus import WORD, document_id, text_or_empty
from fleetcells.llm.expressions import index_range, let

_HASH_BITS = 62
_DIRECT_PROBES = 6


def _is_filled(value: Column) -> Column:
    """Hashes are made odd, so that the even numbers at which bins start can stand for "none"."""
    return value.bitwiseAND(1) == 1


@dataclass(frozen=True)
class MinHash:
    """A fingerprint format: `bits` bits for each of `n_bins` bins, over shingles of `shingle_words` words."""

    shingle_words: int = 5
    n_bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.n_bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.n_bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two, with at most 16 bits a bin and at least 64 in all"
            )

    def fingerprint(self, text: Column) -> Column:
        """The fingerprint of a text's set of shingles, packed into an array of 64-bit numbers.

        A text with fewer words than a shingle is one shingle. That includes null and empty texts,
        which are therefore like each other and unlike all others.
        """
        words = regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)
        return let(
            let(self._bin_minima(let(words, self._shingle_hashes)), self._densified),
            self._packed,
        )

    def likeness(self, a: Column | str, b: Column | str) -> Column:
        """Estimate from two fingerprints the Jaccard similarity of their texts' shingles, from 0 to 1."""
        lowest_bits = lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def n_unequal(difference: Column) -> Column:
            folded = reduce(
                Column.bitwiseOR,
                (shiftrightunsigned(difference, shift) for shift in range(self.bits)),
            )
            return bit_count(folded.bitwiseAND(lowest_bits))

        differences = zip_with(a, b, lambda x, y: x.bitwiseXOR(y))
        unequal = (
            aggregate(differences, lit(0), lambda total, part: total + n_unequal(part))
            / self.n_bins
        )
        return let(
            1 - unequal / (1 - 0.5**self.bits),
            lambda estimate: when(estimate < 0, 0.0).otherwise(estimate),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_from(start: Column) -> Column:
            shingle = F.slice(words, start, self.shingle_words)
            return shiftrightunsigned(xxhash64(shingle), 64 - _HASH_BITS).bitwiseOR(1)

        n_shingles = greatest(size(words) - self.shingle_words + 1, lit(1))
        return transform(sequence(lit(1), n_shingles), hash_from)

    def _bin_minima(self, hashes: Column) -> Column:
        """Sort the bins' starts in among the hashes. After each comes its bin's least hash, or the next start."""
        starts = sequence(
            lit(0), lit(1 << _HASH_BITS), lit((1 << _HASH_BITS) // self.n_bins)
        )
        in_order = sort_array(concat(hashes, starts))
        return let(
            in_order,
            lambda values: F.filter(
                values, lambda _, at: ~_is_filled(get(values, at - 1))
            ),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill the empty bins.

        After a few probes a bin's sequence goes on through all bins in an order given by a hash, so it
        always ends. A borrowed value is hashed with its new bin, or its copies would all match by one chance.
        """

        def borrowed(own: Column, filled: Column) -> Column:
            def probe(found: Column, attempt: Column) -> Column:
                donor = pmod(xxhash64(own, attempt), self.n_bins).cast("int")
                return when(_is_filled(found), found).otherwise(minima[donor])

            def or_first_filled(found: Column) -> Column:
                turns = transform(
                    filled,
                    lambda donor: struct(
                        xxhash64(own, -1 - donor), donor.alias("donor")
                    ),
                )
                return when(_is_filled(found), found).otherwise(
                    minima[array_min(turns)["donor"]]
                )

            return xxhash64(
                aggregate(
                    index_range(_DIRECT_PROBES), expr("0L"), probe, or_first_filled
                ),
                own,
            )

        return let(
            F.filter(
                index_range(self.n_bins), lambda number: _is_filled(minima[number])
            ),
            lambda filled: transform(
                minima,
                lambda value, own: when(_is_filled(value), value).otherwise(
                    borrowed(own, filled)
                ),
            ),
        )

    def _packed(self, values: Column) -> Column:
        per_number = 64 // self.bits

        def append(packed: Column, value: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                shiftright(value, 1).bitwiseAND(2**self.bits - 1)
            )

        return transform(
            index_range(self.n_bins // per_number),
            lambda at: aggregate(
                F.slice(values, at * per_number + 1, per_number),
                lit(0).cast("bigint"),
                append,
            ),
        )


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    return lower(
        array_join(transform(fingerprint, lambda part: lpad(F.hex(part), 16, "0")), "")
    )


def compute_fingerprints(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Each row's `doc_id` and `fingerprint`.

    Null and empty texts share one fingerprint. Null ids and repeated rows pass through; other columns are ignored.
    """
    return docs.select(
        document_id(), scheme.fingerprint(text_or_empty()).alias("fingerprint")
    )


def with_fingerprints(
    rows: DataFrame, scheme: MinHash = MinHash(), **text_columns: str
) -> DataFrame:
    """`rows` with the fingerprint of each named text column, under its keyword. A column of that name is replaced."""
    return rows.withColumns(
        {
            name: scheme.fingerprint(text_or_empty(text))
            for name, text in text_columns.items()
        }
    )
