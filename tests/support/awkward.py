"""Generate a small version of every input table, with a high proportion of edge cases.

All data is synthetic, and much of it is deliberately malformed. Every table is skewed toward one
hot terminal and one of its row keys.
"""

import math
import struct
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support.frames import format_timestamp, write_parquet

HOT_TERMINAL = "3201000000"
# The last two IDs sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
TERMINALS = (
    *(f"320100000{n}" for n in range(1, 6)),
    *(
        "320100006",
        "32010000077",
        "3202000008",
        "3201000001 ",
        " 3201000002",
        "３２０１000003",
        "3201 0",
        "",
    ),
    *("3201～00000", "3201\U0001f68c00000"),
)
TIMES_OF_DAY = (
    "00:00:00",
    "08:20:00",
    "08:20:00",
    "08:20:00",
    "08:20:01",
    "12:00:00",
    "23:59:59",
    "25:61:00",
    "8:2:0.00",
)
COORDINATES = ("112.3", "112.30", "28.6", "0", "0", "", "NaN", " 1", "东")
BUS_LINES = (
    "1路",
    "1路",
    "K2路(区间)",
    '3路"快"',
    "4,5路",
    "",
    "NotFound",
    "～",
    "\U0001f68c",
)
STOPS = (*"ABCDEFGHIJKLMN", " A", "B ", "", "a", "　A", "站")
DAYS = (
    "20230508",
    "20230509",
    "20230510",
    "20230511",
    "20230512",
    "20230513",
    "a/b 日",
    "",
)
COLUMNS = (
    *[("GPSDATA", "GPSSJ"), ("GPSDATA", "JD"), ("GPSDATA", "WD")] * 5,
    *[
        ("META", name)
        for name in (
            "SRC",
            "NOTE",
            "src",
            "ALARM_DOOR",
            "ALARM_DOOR",
            "ALARMXDOOR",
            "JD",
            "GPSSJ",
            "",
        )
    ],
    *[
        ("AUDIT", "EDITOR"),
        ("AUDIT", "ALARM_\U0001f68c"),
        ("AUDIT", "ALARM_～"),
        ("gpsdata", "JD"),
    ],
)
# Boundary values at and around the cutoff timestamps used by the named queries.
VERSIONS = (
    *(
        cutoff + offset
        for cutoff in (1683633600000, 1683720000000, 1683763200000, 1683806400000)
        for offset in (-1, 0, 1)
    ),
    *(-1, 0, 1684108800000, 2**63 - 1),
)
CONFIGS = (
    b'{"fw":"2.1","interval":30,"sensors":[{"name":"door","ok":false},{"name":"gps","ok":true}]}',
    b' {"fw":2.1,"interval":"30","sensors":{}} ',
    b'{"fw":"a","fw":"b","interval":9223372036854775808,"sensors":[1,null,{"ok":false},{"name":"x","ok":"false"}]}',
    *(
        b'{"f\\u0077":"\\"q\\"","interval":-0,"sensors":[]}',
        b'{"interval":3.0}',
        b"{}",
        b"[]",
        b"null",
        b"",
    ),
    *(
        b'{"fw":"2.1"',
        b'{"fw":"2.1"} x',
        b"{}{}",
        b"{'fw':'2.1'}",
        b'{"fw":"\xff"}',
        b'{"interval":NaN}',
    ),
)


class EdgeCaseTables:
    """Seeded test data generator. Each public method returns rows for the table of the same name."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._pick = self._random.choice

    def _terminal(self) -> str:
        return HOT_TERMINAL if self._random.random() < 0.35 else self._pick(TERMINALS)

    def _row_key(self) -> str:
        full_key = f"{self._terminal()} {self._pick(TIMES_OF_DAY)}"
        return self._mostly(full_key, "", "3201", full_key[:10], full_key + " x")

    def _time(self, day: str) -> str:
        timestamp = format_timestamp(
            self._mostly(day, *DAYS[:4]), self._pick(TIMES_OF_DAY)
        )
        return self._mostly(
            timestamp,
            "",
            timestamp[:9],
            timestamp[:10],
            timestamp[:18],
            timestamp.replace("-", "/"),
        )

    def _day(self) -> str:
        return self._mostly(self._pick(DAYS[1:4]), *DAYS)

    def _mostly(self, default, *edge_cases):
        return default if self._random.random() < 0.85 else self._pick(edge_cases)

    def _damaged(self, line: str) -> str:
        truncated = line[: self._random.randrange(len(line) + 1)]
        return self._mostly(
            line,
            "",
            ",,,",
            truncated,
            line + ",,",
            line + ",x",
            f'"{line}"',
            line.replace(",", ";"),
        )

    def _value(self, day: str, qualifier: str) -> str:
        return (
            self._time(day)
            if qualifier == "GPSSJ"
            else self._mostly(self._pick(("1", *COORDINATES)), "a,b", "a\rb")
        )

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self._random.choices(rows, k=len(rows) // 10)

    def gps_readings(self) -> list[tuple]:
        # Start times cover a daylight-saving gap, pre-epoch timestamps and midnight boundaries.
        start_times = (
            datetime(2023, 3, 12, 1, 55),
            datetime(1969, 12, 31, 23, 56),
            datetime(2023, 5, 26, 23, 50),
        )
        start_positions = (
            (112.3, 28.6),
            (112.3, 28.6),
            (179.9995, -16.5),
            (-0.0003, 0.0002),
            (10.0, 89.9992),
        )
        rows = []
        for _ in range(60):
            terminal_id, event_time, (lon, lat) = (
                self._terminal(),
                self._pick(start_times),
                self._pick(start_positions),
            )
            for _ in range(20):
                event_time += timedelta(
                    seconds=self._mostly(
                        self._pick((15, 30, 60)), 0, 0.25, 120, 120.000001, 600, 601
                    )
                )
                lon = (
                    lon + 180 + self._mostly(self._pick((0, 0.00009, 0.0004)), 0.05)
                ) % 360 - 180
                position = self._mostly(
                    (lon, lat),
                    (0.0, 0.0),
                    (None, lat),
                    (lon, math.nan),
                    (lat, 95.0),
                    (0.0, lat),
                )
                received_at = event_time + timedelta(
                    seconds=self._mostly(1.5, -5, 0, 300, 300.001, 1e6)
                )
                rows.append(
                    (
                        len(rows) - 50,
                        self._mostly(terminal_id, None),
                        self._mostly(event_time, None),
                        *position,
                        received_at,
                    )
                )
        return self._with_copies(rows)

    def raw_lines(self) -> list[tuple]:
        rows = []
        for line_no in range(500):
            day = self._pick(DAYS[2:])
            folder = self._mostly(
                f"gps_history_{day}", None, "tmp", f"other_prefix{day}"
            )
            fields = (
                "7",
                self._terminal(),
                self._time(day) + ".0",
                self._pick(COORDINATES),
                self._pick(COORDINATES),
            )
            line = ",".join(fields) + self._pick(("", ",12,250"))
            rows.append(
                (
                    line_no * 997,
                    folder,
                    self._pick(("a.csv", "b.csv")),
                    self._damaged(line),
                )
            )
        return rows

    def day_lines(self) -> list[tuple]:
        rows = []
        for line_no in range(-100, 600):
            day = self._pick(DAYS[2:])
            line = ",".join(
                (
                    self._row_key(),
                    self._time(day),
                    self._pick(COORDINATES),
                    self._pick(COORDINATES),
                )
            )
            rows.append(
                (
                    line_no * 997,
                    day,
                    self._pick(("a.txt", "b.txt")),
                    self._damaged(line),
                )
            )
        return rows

    def directory_lines(self) -> list[tuple]:
        def format_csv_field(text: str) -> str:
            quoted = '"' + text.replace('"', '""') + '"'
            return (
                self._mostly(quoted, text, '"' + text)
                if set(text) & set('",')
                else text
            )

        records = [
            ("businfo.csv", record) for record in self.bus_info() + self.bus_info()
        ]
        records += [
            ("busline.csv", record) for record in self.bus_line() + self.bus_line()
        ]
        return [
            (n, name, self._damaged(",".join(map(format_csv_field, record))))
            for n, (name, record) in enumerate(records)
        ]

    def bus_info(self) -> list[tuple]:
        return [
            (f"B{n}", self._pick(BUS_LINES), self._terminal())
            for n in self._random.sample(range(30), 18)
        ]

    def bus_line(self) -> list[tuple]:
        def make_route() -> str:
            return ",".join(self._random.choices(STOPS, k=self._random.randrange(4)))

        return [
            (f"L{n}", self._pick(BUS_LINES), make_route(), make_route())
            for n in self._random.sample(range(16), 12)
        ]

    def store_tables(self) -> list[tuple]:
        family_lists = (
            ["GPSDATA"],
            ["META", "GPSDATA", "AUDIT"],
            ["GPSDATA", None, "META"],
            ["GPSDATA"],
            ["gpsdata"],
            [],
        )
        return [
            (
                day,
                families,
                [self._mostly(self._row_key(), None) for _ in range(n_splits)],
            )
            for day, families, n_splits in zip(
                (*DAYS[:5], "20230507"), family_lists, (0, 1, 12, 4, 3, 2)
            )
        ]

    def store_cells(self) -> list[tuple]:
        cells = {}
        for _ in range(220):
            day, row_key = self._day(), self._row_key()
            for family, qualifier in self._random.choices(
                COLUMNS, k=self._random.randrange(14)
            ):
                cells[day, row_key, family, qualifier, self._pick(VERSIONS)] = (
                    self._value(day, qualifier)
                )
        return [(*cell_key, value) for cell_key, value in cells.items()]

    def status_cells(self) -> list[tuple]:
        byte_widths = {
            "ONLINE": 1,
            "HEADING": 2,
            "RIDERS": 4,
            "UPTIME": 8,
            "SPEED": 4,
            "ODOMETER": 8,
            "FIX": 8,
            "fix": 8,
        }
        labels = b"", "1路".encode(), b"\xe8\xb7", b"\xed\xa0\x80"
        payloads = {"CONFIG": CONFIGS, "LABEL": labels, "FRAME": (b"", b"\0\xff")}
        infinity = struct.pack(">f", math.inf)
        cells = {}
        for _ in range(700):
            qualifier = self._pick([*byte_widths, *payloads, "CONFIG"])
            width = byte_widths.get(qualifier, 0)
            edge_cases = (
                b"",
                bytes(width),
                b"\x80" + bytes(7)[: width - 1],
                b"\xff" * (width + 1),
                infinity,
            )
            value = (
                self._mostly(self._random.randbytes(width), *edge_cases)
                if width
                else self._pick(payloads[qualifier])
            )
            cells[
                f"{self._terminal()} {self._day()}", qualifier, self._pick(VERSIONS)
            ] = value
        return [(*cell_key, value) for cell_key, value in cells.items()]

    def _entry(self, day: str, op: str) -> tuple:
        family, qualifier = self._pick(COLUMNS)
        value = self._mostly(self._value(day, qualifier), None)
        version = self._pick((None, self._pick(VERSIONS)))
        qualifier = (
            self._pick((qualifier, qualifier, None))
            if op == "delete"
            else self._mostly(qualifier, None)
        )
        return self._mostly(family, None), qualifier, version, value

    def mutations(self) -> list[tuple]:
        rows = []
        for seq in range(-20, 400):
            day, op = self._day(), self._mostly(
                self._pick(("put", "put", "delete")), "put", "PUT", "append"
            )
            entries = [
                self._mostly(self._entry(day, op), None)
                for _ in range(self._random.randrange(5))
            ]
            rows.append(
                (seq, self._pick(VERSIONS[:-1]), day, self._row_key(), op, entries)
            )
        return self._with_copies(rows)

    def index_docs(self) -> list[tuple]:
        doc_keys = dict.fromkeys((self._day(), self._row_key()) for _ in range(300))
        return [
            (
                day,
                row_key,
                self._mostly(row_key[:10], self._terminal()),
                self._time(day),
                self._pick((None, *BUS_LINES)),
            )
            for day, row_key in doc_keys
        ]

    def search_requests(self) -> list[tuple]:
        bounds = (*TIMES_OF_DAY, None, None, None, "", "08", "~")
        return [
            (
                request_id,
                self._mostly(self._day(), None),
                self._pick((None, self._terminal(), self._terminal())),
                self._pick((None, self._pick(BUS_LINES))),
                self._pick(bounds),
                self._pick(bounds),
            )
            for request_id in range(-5, 250)
        ]


def write_edge_case_tables(output_dir: Path, table_names: list[str], seed: int) -> None:
    """Write each table as a directory of Parquet files, with its rows in random order."""
    tables = EdgeCaseTables(seed)
    for name in table_names:
        rows = getattr(tables, name)()
        Random(seed).shuffle(rows)
        for file_index in range(3):
            write_parquet(
                output_dir / f"{name}.parquet" / f"part-{file_index}.parquet",
                rows[file_index::3],
                name,
            )
