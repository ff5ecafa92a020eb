"""Binary codecs for typed values in the store.

Numbers are big-endian. Bytes that are invalid for the type decode to null. To add a custom
type, create a `Codec` from two column functions; see `POSITION` for an example.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    greatest,
    isnan,
    least,
    length,
    lit,
    log2,
    lpad,
    rint,
    shiftleft,
    shiftright,
    struct,
    substring,
    to_json,
    try_parse_json,
    try_validate_utf8,
    unhex,
    when,
)


@dataclass(frozen=True)
class Codec:
    """Serialization for a cell type: `decode` converts a binary column to typed values and `encode` is the inverse."""

    decode: Callable[[Column], Column]
    encode: Callable[[Column], Column]


def _decode_signed(raw: Column, width: int) -> Column:
    unused_bits = 64 - 8 * width
    number = conv(F.hex(when(length(raw) == width, raw)), 16, -10).cast("bigint")
    return shiftright(shiftleft(number, unused_bits), unused_bits)


def _encode_signed(number: Column, width: int) -> Column:
    return unhex(
        substring(lpad(F.hex(number.cast("bigint")), 16, "0"), -2 * width, 2 * width)
    )


def _make_integer_codec(width: int, data_type: str) -> Codec:
    return Codec(
        lambda raw: _decode_signed(raw, width).cast(data_type),
        lambda number: _encode_signed(number.cast(data_type), width),
    )


def _make_float_codec(width: int, fraction_bits: int, data_type: str) -> Codec:
    """Build an IEEE 754 codec. Values are scaled only by powers of two, so encoding and decoding are exact."""
    sign_bit = 8 * width - 1
    inf_bits = (1 << sign_bit) - (1 << fraction_bits)
    nan_bits = inf_bits + (1 << (fraction_bits - 1))
    min_exponent = 2 - (1 << (sign_bit - fraction_bits - 1))

    def decode(raw: Column) -> Column:
        signed = _decode_signed(raw, width)
        bits = signed.bitwiseAND((1 << sign_bit) - 1)
        exponent_offset = greatest(shiftright(bits, fraction_bits) - 1, lit(0))
        significand = bits - shiftleft(exponent_offset, fraction_bits)
        magnitude = (
            when(
                bits < inf_bits,
                significand
                * F.pow(2.0, exponent_offset + (min_exponent - fraction_bits)),
            )
            .when(bits == inf_bits, float("inf"))
            .when(bits > inf_bits, float("nan"))
        )
        return (magnitude * when(signed < 0, -1.0).otherwise(1.0)).cast(data_type)

    def encode(value: Column) -> Column:
        number = value.cast(data_type).cast("double")
        magnitude = F.abs(number)
        rounded_log2 = rint(log2(magnitude))
        exponent = greatest(
            rounded_log2 - (magnitude < F.pow(2.0, rounded_log2)).cast("int"),
            lit(min_exponent),
        )
        significand = (magnitude / F.pow(2.0, exponent - fraction_bits)).cast("bigint")
        bits = (
            when(isnan(magnitude), nan_bits)
            .when(magnitude == float("inf"), inf_bits)
            .otherwise(
                shiftleft((exponent - min_exponent).cast("bigint"), fraction_bits)
                + significand
            )
        )
        # The reciprocal is needed to distinguish -0.0 from 0.0.
        is_negative = least(number, F.pow(number, -1.0)) < 0
        return _encode_signed(
            bits.bitwiseOR(shiftleft(is_negative.cast("bigint"), sign_bit)), width
        )

    return Codec(decode, encode)


BYTES = Codec(lambda raw: raw, lambda raw: raw)
BOOLEAN = Codec(
    lambda raw: _decode_signed(raw, 1) != 0,
    lambda flag: _encode_signed(-flag.cast("int"), 1),
)
SHORT = _make_integer_codec(2, "smallint")
INT = _make_integer_codec(4, "int")
LONG = _make_integer_codec(8, "bigint")
FLOAT = _make_float_codec(4, 23, "float")
DOUBLE = _make_float_codec(8, 52, "double")
TEXT = Codec(
    lambda raw: try_validate_utf8(raw.cast("string")), lambda text: text.cast("binary")
)
JSON = Codec(
    lambda raw: try_parse_json(TEXT.decode(raw)),
    lambda value: TEXT.encode(to_json(value)),
)

_UNITS_PER_DEGREE = 1_000_000


def _decode_position(raw: Column) -> Column:
    lon, lat = (
        INT.decode(substring(raw, start, 4)) / _UNITS_PER_DEGREE for start in (1, 5)
    )
    return when(length(raw) == 8, struct(lon.alias("jd"), lat.alias("wd")))


def _encode_position(position: Column) -> Column:
    return concat(
        *(INT.encode(rint(position[axis] * _UNITS_PER_DEGREE)) for axis in ("jd", "wd"))
    )


# A `struct<jd, wd>` (longitude, latitude) packed as two 4-byte integers in microdegrees.
POSITION = Codec(_decode_position, _encode_position)
