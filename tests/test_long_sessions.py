"""Flow starts of long sessions that many tasks share, against a plain walk over the packets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flowsight.operators.assembly import assign_flows
from flowsight.schemas import PACKET_SCHEMA


def walk(times: list[int], idle_ms: int, active_ms: int) -> dict[int, int]:
    start, last, out = None, None, {}
    for t in sorted(set(times)):
        if start is None or t - last > idle_ms or t - start > active_ms:
            start = t
        out[t], last = start, t
    return out


@pytest.mark.parametrize("idle, active, block", [(1, 1, 1), (1, 1, 4), (3, 1, 2), (0.5, 2, 3), (1, 1, 1000)])
def test_flow_starts_match_a_walk(spark, idle, active, block):
    rng = random.Random(block)
    rows, expected, n = [], {}, 0
    for port, step in ((1, 3), (2, 400), (3, 990), (None, 1500), (5, 40_000)):
        times, t = [], rng.randrange(5000)
        for _ in range(400):
            t += rng.choice([0, 1, rng.randrange(step + 1), step])
            times.append(t)
        starts = walk(times, int(idle * 1000), int(active * 1000))
        for t in times:
            n += 1
            expected[n] = starts[t]
            rows.append((n, t, "10.0.0.1", None if port == 3 else "10.0.0.2", port, 80, 6, 64, "A", 40))
    got = assign_flows(spark.createDataFrame(rows, PACKET_SCHEMA), idle, active, block_buckets=block)
    assert {r.packet_id: r["__flow_start"] for r in got.collect()} == expected


def test_an_endless_session_is_cut_into_blocks(spark):
    # A packet every 50 ms for 100,000 s in one conversation.
    packets = spark.range(2_000_000).select(
        F.col("id").alias("packet_id"), (F.col("id") * 50).alias("ts_ms"), F.lit("10.0.0.1").alias("sourceIPAddress"),
        F.lit("10.0.0.2").alias("destinationIPAddress"), F.lit(1).alias("sourceTransportPort"), F.lit(2).alias("destinationTransportPort"))
    starts = sorted(r[0] for r in assign_flows(packets, block_buckets=8).select("__flow_start").distinct().collect())
    assert starts == [i * 1_000_050 for i in range(len(starts))] and len(starts) == 100
