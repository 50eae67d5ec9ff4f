"""Streaming results equal the batch results over several micro-batches and a restart."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

from flowsight.operators.assembly import flow_records
from flowsight.operators.detectors import detector_summary, detector_summary_within
from flowsight.schemas import IDENTITY, KEY_SCHEMA, PACKET_COLUMNS, PACKET_SCHEMA, START
from flowsight.streaming.detectors import latest_summary, start_detector_summary
from flowsight.streaming.flows import _flow_heads, start_flow_records

from conftest import assert_same_rows, data_dir

FLUSH_MS = 3_600_000 + 2_000_000 + 60_000


def _replay(spark, start):
    packets = spark.read.parquet(f"{data_dir('sf0.001')}/packets.parquet").select(*PACKET_COLUMNS)
    root = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    lo, hi, last = packets.agg(F.min("packet_id"), F.max("packet_id"), F.max("ts_ms")).first()
    span = (hi - lo) // 4 + 1

    def write(batch):
        packets.where((F.col("packet_id") >= lo + batch * span)
                      & (F.col("packet_id") < lo + (batch + 1) * span)) \
            .coalesce(1).write.parquet(f"{root}/in/b{batch}")

    write(0)
    write(1)
    source = (spark.readStream.schema(PACKET_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{root}/in"))
    query = start(source, f"{root}/out", f"{root}/ck")
    query.processAllAvailable()
    query.stop()
    write(2)
    write(3)
    # Punctuation row: NULL endpoints, a time past every expiry, flushes all state.
    spark.createDataFrame([(None, last + FLUSH_MS) + (None,) * 8], PACKET_SCHEMA) \
        .coalesce(1).write.parquet(f"{root}/in/b9")
    query = start(source, f"{root}/out", f"{root}/ck")
    query.processAllAvailable()
    query.stop()
    return packets, spark.read.parquet(f"{root}/out")


def test_stream_flows_equal_batch(spark):
    packets, got = _replay(spark, start_flow_records)
    assert_same_rows(got.collect(), flow_records(packets).collect())


def test_stream_detectors_equal_batch(spark):
    keys = spark.read.parquet(f"{data_dir('odd')}/flow_keys.parquet").select(*IDENTITY)
    root = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    source = (spark.readStream.schema(KEY_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet)
    for part in range(3):  # stopped and started again for each file; its rows are in no order
        keys.where(F.pmod(F.xxhash64(*IDENTITY), F.lit(3)) == part).coalesce(1).write.parquet(f"{root}/in/{part}")
        query = start_detector_summary(source(f"{root}/in"), f"{root}/out", f"{root}/ck", lateness="36500 days")
        query.processAllAvailable()
        query.stop()
        assert latest_summary(spark, f"{root}/out").count() > 0
    got = latest_summary(spark, f"{root}/out").collect()
    width = 600_000
    starts = [r[0] for r in keys.select(F.floor(F.col(START) / width) * width).distinct().collect()]
    assert len(got) == 3 * len(starts)
    for start in sorted(starts)[:2]:
        rows = keys.where((F.col(START) >= start) & (F.col(START) < start + width))
        assert_same_rows([tuple(r)[1:] for r in got if r[0] == start], detector_summary(rows).collect())


def test_window_without_ports_has_empty_scan_rows(spark):
    keys = spark.createDataFrame([(5, "a", "b", None, None)], KEY_SCHEMA)
    got = {r["detector"]: tuple(r)[2:] for r in detector_summary_within(keys, START).collect()}
    assert got == {"flood": (35.0, 1, 1.0, None, 0, 0), "horizontal_scan": (1.0, 0, None, None, 0, 0),
                   "vertical_scan": (50.0, 1, 0.0, None, 0, 0)}


def test_windows_get_few_files_from_many_tasks(spark, tmp_path):
    keys = spark.range(2000).selectExpr("id * 600 AS flowStartMilliseconds", "concat('s', id) AS sourceIPAddress",
                                        "'d' AS destinationIPAddress", "1 AS sourceTransportPort",
                                        "2 AS destinationTransportPort")
    keys.coalesce(1).write.parquet(f"{tmp_path}/in")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        query = start_detector_summary(spark.readStream.schema(KEY_SCHEMA).parquet(f"{tmp_path}/in"), f"{tmp_path}/out",
                                       f"{tmp_path}/ck")
        query.processAllAvailable()
        query.stop()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    windows = list((tmp_path / "out" / "partners").glob("windowStartMilliseconds=*"))
    assert len(windows) == 2
    assert all(len(list(w.rglob("*.parquet"))) == 1 for w in windows)
    assert {r["groups"] for r in latest_summary(spark, f"{tmp_path}/out").collect()} == {1, 1000}


def test_conversations_share_state_and_calls(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("flowsight.streaming.flows.PARTS", 2)
    packets = spark.range(600).selectExpr(
        "id AS packet_id", "1000 + id AS ts_ms", "concat('10.0.0.', id % 200) sourceIPAddress", "'10.0.1.1' destinationIPAddress",
        "IF(id % 3 = 0, NULL, 7) sourceTransportPort", "9 destinationTransportPort", "17 protocolIdentifier", "64 ipTTL",
        "CAST(NULL AS string) _tcpFlags", "60L octetTotalCount").to(PACKET_SCHEMA)
    packets.coalesce(1).write.parquet(f"{tmp_path}/in/0")
    source = (spark.readStream.schema(PACKET_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in"))
    query = start_flow_records(source, f"{tmp_path}/out", f"{tmp_path}/ck")
    query.processAllAvailable()
    states = [s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]]
    assert 0 < max(states) < 30
    spark.createDataFrame([(None, FLUSH_MS + 2000) + (None,) * 8], PACKET_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/1")
    query.processAllAvailable()
    query.stop()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out").collect(), flow_records(packets).collect())


def test_flows_begin_after_silence_and_after_the_active_timeout():
    rng = np.random.default_rng(1)
    talk = np.sort(rng.integers(0, 5, 400))
    ts = np.concatenate([np.sort(rng.choice(6000, (talk == t).sum(), replace=False)) for t in range(5)])
    expected, start = [], None
    for i in range(400):
        if i == 0 or talk[i] != talk[i - 1] or ts[i] - ts[i - 1] > 100 or ts[i] - start > 300:
            expected.append(i)
            start = ts[i]
    assert _flow_heads(talk, ts, 100, 300).tolist() == expected
