"""Pure-Python reference implementations of binary decoding and device configuration parsing."""

import json
import struct
from typing import Any


def unpack(struct_format: str, raw: bytes | None) -> Any:
    """Decode a single big-endian value, or return None if `raw` is None or has the wrong length."""
    if raw is None or len(raw) != struct.calcsize(struct_format):
        return None
    return struct.unpack(f">{struct_format}", raw)[0]


def text(raw: bytes | None) -> str | None:
    try:
        return None if raw is None else raw.decode()
    except UnicodeDecodeError:
        return None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_device_config(raw: bytes) -> tuple:
    """Parse a JSON device config into `(is_object, fw, interval_s, n_sensors, failed_sensors)`."""
    try:
        config = json.loads(raw.decode(), parse_constant=_reject_json_constant)
    except ValueError:
        config = None
    if not isinstance(config, dict):
        return False, None, None, None, None
    fw = config.get("fw")
    interval = config.get("interval")
    sensors = config.get("sensors")
    base_fields = (
        True,
        fw if isinstance(fw, str) else None,
        interval if type(interval) is int and -(2**63) <= interval < 2**63 else None,
    )
    if not isinstance(sensors, list):
        return *base_fields, None, None
    failed = [
        sensor
        for sensor in sensors
        if isinstance(sensor, dict) and sensor.get("ok") is False
    ]
    return (
        *base_fields,
        len(sensors),
        [sensor["name"] for sensor in failed if isinstance(sensor.get("name"), str)],
    )
