"""Message queries checked against a plain-Python decoding of the same records."""

import json
import math
import os
from collections import defaultdict

import pandas as pd
import pytest
from stratum.plans import weather

FIELDS = {"city": str, "temp_k": float, "humidity": float, "wind_speed": float, "weather": str, "timestamp": int}


def _decode(value: bytes):
    """Brute-force reading decoder: strict JSON types, everything else null."""
    try:
        obj = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return dict.fromkeys(FIELDS)
    if not isinstance(obj, dict):
        return dict.fromkeys(FIELDS)
    out = {}
    for name, kind in FIELDS.items():
        v = obj.get(name)
        if isinstance(v, bool):
            v = None
        elif kind is float and isinstance(v, int | float):
            v = float(v)
        elif kind is int and isinstance(v, int):
            v = v
        elif kind is str and isinstance(v, str):
            v = v
        else:
            v = None
        out[name] = v
    return out


@pytest.fixture(scope="module")
def messages(sf01):
    return pd.read_parquet(os.path.join(sf01, "weather_messages.parquet"))


def test_published_messages_have_six_fields(spark, sf01):
    rows = weather.publish_messages(spark, sf01).collect()
    payloads = pd.read_parquet(os.path.join(sf01, "weather_payloads.parquet"))
    ok = 0
    for p in payloads["payload"]:
        try:
            obj = json.loads(p) if p is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict) and (obj.get("cod") == 200 and not isinstance(obj.get("cod"), bool)
                                      or obj.get("cod") == "200"):
            ok += 1
    assert len(rows) == ok
    for r in rows:
        assert r.key is None
        assert set(json.loads(bytes(r.value).decode("utf-8"))) == set(FIELDS)


def test_late_readings_match_python(spark, sf01, messages):
    acc = defaultdict(lambda: [0, 0, None])
    for ts, value in zip(messages["timestamp"], messages["value"]):
        r = _decode(value)
        if r["city"] is None:
            continue
        a = acc[r["city"]]
        a[0] += 1
        if r["timestamp"] is not None:
            delay = int(pd.Timestamp(ts).timestamp()) - r["timestamp"]
            a[1] += delay > 3600
            a[2] = delay if a[2] is None else max(a[2], delay)
    got = {r.city: (r.readings, r.late_readings, r.max_delay_s) for r in weather.late_readings(spark, sf01).collect()}
    assert got == {city: tuple(v) for city, v in acc.items()}
    assert any(v[1] > 0 for v in acc.values())
