"""Sessions and peaks against plain-Python versions, from a table and from a stream.

Signals are those of the test tables, and a few made up for the tests.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gamefold.operators.sessions import peak_players, title_sessions
from gamefold.streaming import sessions as live
from tests import brute

START = datetime(2026, 3, 1, 23, 0, tzinfo=timezone.utc)


def sessions_of(rows):
    groups = defaultdict(set)
    for r in rows:
        if r["operation"] == "play" and None not in (r["user_id"], r["game_name"], r["event_time"]) and r["received_at"] <= r["event_time"] + timedelta(hours=24):
            value = r["value"]
            groups[r["user_id"], r["game_name"]].add((r["event_time"], "nan" if value is not None and math.isnan(value) else value))
    out = []
    for key, events in groups.items():
        cut = []
        for at, value in sorted(events, key=lambda e: e[0]):
            if cut and at - cut[-1][-1][0] <= timedelta(minutes=30):
                cut[-1].append((at, value))
            else:
                cut.append([(at, value)])
        for s in cut:
            hours = math.nan if any(v == "nan" for _, v in s) else sum(v for _, v in s if v is not None)
            out.append((*key, s[0][0], s[-1][0], (s[-1][0] - s[0][0]).total_seconds(), round(hours, 6), len(s)))
    return out


def plain(rows):
    return sorted(brute.key(tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else round(v, 6) if isinstance(v, float) else v for v in r)) for r in rows)


def made_up(offsets, user=1, late=0):
    """Signals so many minutes after the start."""
    at = [START + timedelta(minutes=m) for m in offsets]
    return [{"user_id": user, "game_name": "g", "operation": "play", "value": 0.5, "event_time": t, "received_at": t + timedelta(minutes=late)} for t in at]


SCHEMA = pa.schema([("user_id", pa.int64()), ("game_name", pa.string()), ("operation", pa.string()), ("value", pa.float64()),
                    ("event_time", pa.timestamp("us", "UTC")), ("received_at", pa.timestamp("us", "UTC"))])


@pytest.fixture(scope="module")
def signals(data_root):
    rows = pq.read_table(f"{data_root}/odd/play_signals.parquet").to_pylist()
    rows += made_up([0, 30, 60.001, 91]) + made_up([0, 10, 20], user=2) + made_up([10], user=3) + made_up([5], user=4, late=24 * 60 + 1)
    rows += made_up([40], user=2, late=20 * 60) + made_up([600], user=5, late=-300)  # a late signal, and a clock that runs ahead
    for r in rows:
        for c in ("event_time", "received_at"):
            r[c] = r[c] and r[c].replace(tzinfo=timezone.utc)
    return sorted(rows, key=lambda r: r["received_at"])


def stored(rows, folder, parts):
    os.makedirs(folder, exist_ok=True)
    step = math.ceil(len(rows) / parts)
    for i in range(parts):
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows[i * step : (i + 1) * step], SCHEMA), path)
        os.utime(path, (1_000_000 + i * 100,) * 2)
    return folder


def test_sessions_of_a_table(spark, signals, scratch):
    got = title_sessions(spark.read.parquet(stored(signals, f"{scratch}/in", 2)))
    assert plain(map(tuple, got.collect())) == plain(sessions_of(signals))
    assert not title_sessions(spark.createDataFrame([], live.SIGNALS_SCHEMA)).collect()


def test_sessions_of_a_stream_across_stops(spark, signals, scratch):
    want, folder, half = plain(sessions_of(signals)), f"{scratch}/in", len(signals) // 2
    run = lambda: live.follow_sessions(live.signal_stream(spark, folder, 1), f"{scratch}/out", f"{scratch}/ckpt")
    stored(signals[:half], folder, 3)
    assert plain(map(tuple, run().collect())) == plain(sessions_of(signals[:half]))
    for name in sorted(os.listdir(stored(signals[half:], f"{scratch}/more", 3))):
        os.rename(f"{scratch}/more/{name}", f"{folder}/more-{name}")
    assert plain(map(tuple, run().collect())) == want
    final = spark.read.parquet(f"{scratch}/out/sessions").where("final")
    assert final.count() == final.select("user_id", "game_name", "start_micros").distinct().count() > 0


def test_peaks(spark, signals, scratch):
    day, found = timedelta(days=1), {}
    cut = sessions_of(signals)
    for _, game, start, end, *_ in cut:
        first = start.replace(hour=0, minute=0, second=0, microsecond=0)
        while first <= end:
            for at in {max(start, first)}:
                players = sum(g == game and s <= at <= e for _, g, s, e, *_ in cut)
                best = found.get((game, first), (0, None))
                if players > best[0] or players == best[0] and at < best[1]:
                    found[game, first] = (players, at)
            first += day
    got = peak_players(title_sessions(spark.read.parquet(stored(signals, f"{scratch}/in", 1)))).collect()
    want = {(game, first.date()): (n, at.replace(tzinfo=None)) for (game, first), (n, at) in found.items()}
    assert {(r.game_name, r.day): (r.peak_players, r.peak_at) for r in got} == want
