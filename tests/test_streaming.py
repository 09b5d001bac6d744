"""Streams equal their batch queries however the input is batched, stopped and restarted.

Inputs are small broker logs and text lines built here, landed as several parquet files; the
last file carries a heartbeat record a day later (in a topic or stream no job reads) so that
event time passes every window, as it would on a live stream.
"""

import datetime as dt
import json
import random

import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from tidemark.operators import decode as D
from tidemark.operators import signals as SG
from tidemark.operators import text as T
from tidemark.streaming import market as SM

T0 = dt.datetime(2026, 3, 2, 1, 0, 0)
ENV = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
LINES = "line_no bigint, stream string, value string, ts timestamp"


def land(spark, rows, schema, folder, parts):
    """Write ``rows`` (in arrival order) as ``parts`` files, one folder each, in order."""
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        spark.createDataFrame(rows[i * size:(i + 1) * size], schema).coalesce(1).write.parquet(f"{folder}/p{i:03d}")


def signal_log_rows(n=400, seed=7):
    rng = random.Random(seed)
    rows, offsets = [], {0: 0, 1: 0}
    for i in range(n):
        part = rng.randint(0, 1)
        late = rng.random() < 0.1
        ts = T0 + dt.timedelta(seconds=10 * i - (rng.randint(1, 200) if late else 0))
        code = rng.choice(["A.SZ", "B.SH", "C.SZ"])
        sig = rng.choice([1, 2, 3, 4, 4, 5, "x"])
        value = json.dumps({"stockCode": code, "wodeSignal": sig}) if rng.random() < 0.7 else json.dumps({"stock_code": code, "wd_Code": str(sig)})
        rows.append(("wodeSignal", part, offsets[part], None, value, ts))
        if rng.random() < 0.05:
            rows.append(rows[-1])
        offsets[part] += 1
    return rows


def heartbeats(spark, folder):
    """Two trailing files, each one record a day past the data, read in separate triggers."""
    for i in range(2):
        beat = [("heartbeat", -1, -1 - i, None, "", T0 + dt.timedelta(days=2, seconds=i))]
        spark.createDataFrame(beat, ENV).coalesce(1).write.parquet(f"{folder}/p9{i:02d}")


def test_signal_stream_equals_batch_across_restart(spark, tmp_dir):
    rows = signal_log_rows()
    source = f"{tmp_dir}/in"
    land(spark, rows[: len(rows) // 2], ENV, f"{source}/a", 3)
    out = f"{tmp_dir}/out"
    SM.signal_alert_job(spark, f"{source}/*/p*", out, max_files_per_trigger=1)
    land(spark, rows[len(rows) // 2:], ENV, f"{source}/b", 3)
    heartbeats(spark, f"{source}/c")
    streamed = SM.signal_alert_job(spark, f"{source}/*/p*", out, max_files_per_trigger=1)
    envelope = spark.createDataFrame(rows, ENV)
    batch = SG.signal_transitions(D.decode_signals(D.distinct_messages(envelope)))
    assert_same_rows(streamed.collect(), batch.collect(), "signal transitions")
    logged = spark.read.parquet(f"{out}/wd_signal_log").drop("batch_id")
    assert logged.count() == D.decode_signals(D.distinct_messages(envelope)).count()


def text_rows(n=600, seed=3):
    rng = random.Random(seed)
    vocab = ["alpha", "beta", "Beta", "gamma", "", "delta,"]
    rows = []
    for i in range(n):
        words = [rng.choice(vocab) for _ in range(rng.randint(0, 4))]
        late = rng.random() < 0.05
        ts = T0 + dt.timedelta(seconds=3 * i - (rng.randint(1, 500) if late else 0))
        rows.append((i, "words" if i % 3 else "search", " ".join(words), ts))
    rows.append((-1, "heartbeat", "", T0 + dt.timedelta(days=1)))
    return rows
