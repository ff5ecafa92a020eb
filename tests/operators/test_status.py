import json
from random import Random

from fleetcells.operators import status
from tests.support.awkward import CONFIGS
from tests.support.by_hand import parse_device_config
from tests.support.compare import assert_same_rows
from tests.support.frames import frame


def assert_configs_match_reference(configs):
    cells_df = frame(
        [(str(n), "CONFIG", 1, raw) for n, raw in enumerate(configs)], "status_cells"
    )
    expected = [(str(n), *parse_device_config(raw)) for n, raw in enumerate(configs)]
    assert_same_rows(status.parse_device_configs(status.as_cells(cells_df)), expected)


def test_edge_case_configs_match_reference():
    # Synthetic inputs that a lenient parser would accept as a single JSON object.
    malformed = [
        b'{},"end"',
        b"{}]",
        b'{},"end"]',
        b"\xef\xbb\xbf{}",
        b'{"a":01}',
        b'{"a":1,}',
        b'{"fw":"\n"}',
    ]
    nested = [
        b'{"fw":{"fw":"x"},"sensors":[[{"name":"a","ok":false}],"{\\"name\\":\\"b\\",\\"ok\\":false}"]}'
    ]
    assert_configs_match_reference(
        [
            *CONFIGS,
            *malformed,
            *nested,
            b'{"FW":"x","interval":1e2}',
            b'{"fw":"x","fw":null}',
        ]
    )


def test_fuzzed_configs_match_reference():
    # Generate synthetic inputs by replacing, inserting or deleting a few bytes in each config.
    rng, configs = Random(0), []
    for _ in range(3000):
        raw = bytearray(rng.choice(CONFIGS[:4]))
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(raw))
            raw[offset : offset + rng.randrange(2)] = rng.choices(
                b'{}[]",:\\ 0-.es', k=rng.randrange(2)
            )
        configs.append(bytes(raw))
    assert_configs_match_reference(configs)


def test_large_configs_are_parsed_without_truncation():
    sensors = [{"name": f"s{n}", "ok": n % 1000 != 999} for n in range(20_000)]
    assert_configs_match_reference(
        [json.dumps({"sensors": sensors, "fw": '"\\' * 50_000}).encode()]
    )
