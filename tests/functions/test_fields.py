import csv
import io
from random import Random

from pyspark.sql.functions import col

from fleetcells.functions.fields import csv_fields, first_field, plain_fields
from tests.support.frames import frame


def apply_splitter(splitter, lines):
    df = frame([(line,) for line in lines], "line string").select(
        "line", splitter(col("line"))
    )
    return dict(df.collect())


def test_first_field():
    expected = {"a,b": "a", " a ": " a ", ",b": "", "": ""}
    assert apply_splitter(first_field, expected) == expected


def test_plain_fields_drops_only_trailing_empty_fields():
    expected = {
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        '"a,b"': ['"a', 'b"'],
        "a, ": ["a", " "],
        ",,": [""],
    }
    assert apply_splitter(plain_fields, expected) == expected


def test_csv_fields_parses_csv_writer_output():
    rng, expected = Random(0), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a ,"路\\', k=rng.randrange(4)))
            for _ in range(rng.randint(1, 4))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(fields)
        expected[buffer.getvalue()] = fields
    assert apply_splitter(csv_fields, expected) == expected


def test_csv_fields_returns_null_for_malformed_quotes():
    lines = ['a,"b', 'a,b"c', 'a,"b"c', 'a, "b"', '"a""']
    assert apply_splitter(csv_fields, lines) == dict.fromkeys(lines)


def test_csv_fields_handles_very_long_lines():
    field = 'stop "x",' * 50_000
    line = '1,"' + field.replace('"', '""') + '"' + ",y" * 50_000
    assert apply_splitter(csv_fields, [line])[line] == ["1", field, *["y"] * 50_000]
