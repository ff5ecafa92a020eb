import math
import struct
from random import Random

import pytest
from pyspark.sql.functions import col

from fleetcells.functions import codecs
from tests.support.by_hand import unpack
from tests.support.frames import frame

NUMERIC_CODECS = {
    "h": codecs.SHORT,
    "i": codecs.INT,
    "q": codecs.LONG,
    "f": codecs.FLOAT,
    "d": codecs.DOUBLE,
}


def round_trip(codec, values):
    """Return a (decoded, re-encoded) pair for each byte string."""
    decoded_df = frame([(raw,) for raw in values], "raw binary").select(
        codec.decode(col("raw")).alias("value")
    )
    return [
        tuple(row)
        for row in decoded_df.select("value", codec.encode(col("value"))).collect()
    ]


def generate_bit_patterns(n_bytes):
    """Generate byte strings around every sign and exponent boundary, plus random ones."""
    n_bits, rng = 8 * n_bytes, Random(n_bytes)
    boundaries = [
        ((prefix << (n_bits - 12)) + offset) % 2**n_bits
        for prefix in range(2**12)
        for offset in (-1, 0, 1)
    ]
    return [bits.to_bytes(n_bytes) for bits in boundaries] + [
        rng.randbytes(n_bytes) for _ in range(2000)
    ]


@pytest.mark.parametrize("layout", NUMERIC_CODECS)
def test_numeric_round_trip_is_bit_exact(layout):
    patterns = generate_bit_patterns(struct.calcsize(layout))
    for raw, (value, encoded) in zip(
        patterns, round_trip(NUMERIC_CODECS[layout], patterns), strict=True
    ):
        expected = unpack(layout, raw)
        if math.isnan(expected):
            assert math.isnan(value) and math.isnan(unpack(layout, encoded))
        else:
            assert (value, encoded) == (expected, raw)


@pytest.mark.parametrize(
    "codec", [*NUMERIC_CODECS.values(), codecs.BOOLEAN, codecs.POSITION]
)
def test_null_or_invalid_length_returns_null(codec):
    assert (
        round_trip(codec, [None, b"", bytes(3), bytes(9), b"\xff" * 100])
        == [(None, None)] * 5
    )


def test_nonzero_byte_decodes_to_true():
    actual = round_trip(codecs.BOOLEAN, [b"\x00", b"\x01", b"\xff"])
    assert actual == [(False, b"\x00"), (True, b"\xff"), (True, b"\xff")]


def test_text_must_be_valid_utf8():
    actual = round_trip(codecs.TEXT, [b"", "1路".encode(), b"\xe8\xb7", b"\xc0\x80"])
    assert actual == [("", b""), ("1路", "1路".encode()), (None, None), (None, None)]


def test_json_is_encoded_compactly():
    actual = round_trip(codecs.JSON, [b'{ "a": [1, "x", null] }', b'{"a":'])
    assert [encoded for _, encoded in actual] == [b'{"a":[1,"x",null]}', None]


def test_position_round_trip_is_lossless():
    patterns = generate_bit_patterns(8)
    for raw, (position, encoded) in zip(
        patterns, round_trip(codecs.POSITION, patterns), strict=True
    ):
        assert list(position) == [
            microdegrees / 1e6 for microdegrees in struct.unpack(">ii", raw)
        ]
        assert encoded == raw
