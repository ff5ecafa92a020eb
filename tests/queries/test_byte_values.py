"""Check queries on byte-valued cells against Python's `struct` and `json` modules."""

import math
import struct
from collections import defaultdict

from tests.support.by_hand import parse_device_config, text, unpack
from tests.support.compare import assert_same_rows

STRUCT_FORMATS = {
    "ONLINE": "?",
    "HEADING": "h",
    "RIDERS": "i",
    "UPTIME": "q",
    "SPEED": "f",
    "ODOMETER": "d",
}


def get_latest_values(tables):
    rows = defaultdict(dict)
    for row_key, qualifier, _, raw in tables.sql(
        "FROM status_cells ORDER BY cell_version"
    ):
        rows[row_key][qualifier] = raw
    return rows


def test_read_typed_values(tables):
    expected = []
    for row_key, cells in get_latest_values(tables).items():
        decoded = {
            name: unpack(fmt, cells.get(name)) for name, fmt in STRUCT_FORMATS.items()
        }
        decoded["LABEL"] = text(cells.get("LABEL"))
        frame_hex = cells["FRAME"].hex().upper() if "FRAME" in cells else None
        n_undecodable = sum(
            name in cells and value is None for name, value in decoded.items()
        )
        expected.append((row_key, *decoded.values(), frame_hex, n_undecodable))
    assert_same_rows(tables.query("read_typed_values"), expected)


def test_read_json_cells(tables):
    rows = get_latest_values(tables).items()
    expected = [
        (row_key, *parse_device_config(cells["CONFIG"]))
        for row_key, cells in rows
        if "CONFIG" in cells
    ]
    assert_same_rows(tables.query("read_json_cells"), expected)


def test_read_custom_codec(tables):
    expected = []
    for row_key, _, version, raw in tables.sql(
        "FROM status_cells WHERE qualifier = 'FIX'"
    ):
        if len(raw) == 8:
            expected.append(
                (
                    row_key,
                    version,
                    *(n / 1e6 for n in struct.unpack(">ii", raw)),
                    raw.hex().upper(),
                )
            )
        else:
            expected.append((row_key, version, None, None, None))
    assert_same_rows(tables.query("read_custom_codec"), expected)


def test_put_typed_values(tables):
    readings = tables.sql(
        "SELECT DISTINCT * FROM gps_readings WHERE zdbh IS NOT NULL AND gps_time IS NOT NULL"
    )
    expected = []
    for reading_id, zdbh, time, jd, wd, _ in readings:
        values = {
            "ID": struct.pack(">q", reading_id),
            "SECOND": struct.pack(
                ">i", time.hour * 3600 + time.minute * 60 + time.second
            ),
            "HOUR": struct.pack(">h", time.hour),
            "LOCAL": b"\xff" if zdbh.startswith("3201") else b"\x00",
            "ZDBH": zdbh.encode(),
            "DOC": f'{{"id":{reading_id},"hour":{time.hour}}}'.encode(),
        }
        for name, fmt, degrees in (("JD", ">d", jd), ("WD", ">f", wd)):
            if degrees is not None and not math.isnan(degrees):
                values[name] = struct.pack(fmt, degrees)
        table_and_key = f"{time:%Y%m%d}", f"{zdbh} {time:%H:%M:%S}"
        expected += [
            (*table_and_key, name, reading_id, raw.hex().upper())
            for name, raw in values.items()
        ]
    assert_same_rows(tables.query("put_typed_values"), expected)
