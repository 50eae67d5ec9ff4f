"""Flows that several sensors saw are merged; a single sensor's export stays as it is."""

from __future__ import annotations

import tempfile

from flowsight.operators.sightings import merge_sightings
from flowsight.schemas import FLOW_SCHEMA, PACKETS, START


def _flow(sensor, start, packets, turned=False, port=5000):
    ends = [("10.0.0.1", port), ("10.0.0.2", None)][::-1 if turned else 1]
    return (sensor, start, start + 5, 5, ends[0][0], ends[1][0], ends[0][1], ends[1][1], packets, 100, 17, None)


def _flows(spark, rows):
    return spark.createDataFrame(rows, "sensor string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLOW_SCHEMA))


def test_sights_follow_each_other_within_a_second(spark):
    rows = [_flow("b", 0, 3), _flow("a", 900, 3, turned=True), _flow("c", 1_800, 2), _flow("a", 2_801, 1),
            _flow("b", 2_801, 1), _flow("a", 2_801, 1, port=5001)]
    for given in (rows, rows[::-1]):
        got = merge_sightings(_flows(spark, given)).select(START, PACKETS, "sourceTransportPort", "sensor", "sights")
        assert sorted(map(tuple, got.collect())) == [
            (0, 3, 5000, "b", 3), (2_801, 1, 5000, "a", 2), (2_801, 1, 5001, "a", 1)]
    assert merge_sightings(_flows(spark, [])).count() == 0
