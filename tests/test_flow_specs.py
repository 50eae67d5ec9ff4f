"""Flows by free choice of key fields and by sensor, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from flowsight.operators.assembly import flow_records, flows_by_specs
from flowsight.schemas import BYTES, DPORT, DST, PROTOCOL, SPORT, SRC
from flowsight.tables import read_table

from conftest import assert_same_rows, data_dir

SPECS = {
    "hosts": {"key_features": [SRC, DST], "bidirectional": True, "active_timeout": 1000, "idle_timeout": 1000},
    "service": {"key_features": [DST, DPORT, PROTOCOL], "bidirectional": False,
                "active_timeout": 600, "idle_timeout": 60},
    "all fields": {"key_features": [SRC, DST, SPORT, DPORT, PROTOCOL], "bidirectional": True,
                   "active_timeout": 100, "idle_timeout": 300},
}


def _brute_force(packets, name, spec):
    """Sorts each key's packets and cuts them one by one."""
    groups = defaultdict(list)
    for p in packets:
        ends = [tuple((p[f] is not None, p[f]) for f in side if f in spec["key_features"])
                for side in ((SRC, SPORT), (DST, DPORT))]
        if spec["bidirectional"]:
            ends.sort()
        groups[(*ends, p[PROTOCOL] if PROTOCOL in spec["key_features"] else None)].append(p)
    for members in groups.values():
        members.sort(key=lambda p: (p["ts_ms"], p["packet_id"]))
        flows, last = [], None
        for p in members:
            if (last is None or p["ts_ms"] - last > spec["idle_timeout"] * 1000
                    or p["ts_ms"] - flows[-1][0]["ts_ms"] > spec["active_timeout"] * 1000):
                flows.append([])
            flows[-1].append(p)
            last = p["ts_ms"]
        for flow in flows:
            yield (name, *[flow[0][c] if c in spec["key_features"] else None for c in (SRC, DST, DPORT, PROTOCOL)],
                   flow[0]["ts_ms"], flow[-1]["ts_ms"], len(flow), sum(p[BYTES] for p in flow))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_specs_match_brute_force(spark, folder):
    packets = read_table(spark, data_dir(folder), "packets")
    rows = [r.asDict() for r in packets.collect()]
    expected = [flow for name, spec in SPECS.items() for flow in _brute_force(rows, name, spec)]
    assert_same_rows(flows_by_specs(packets, SPECS).collect(), expected)


def test_unknown_key_field_is_refused(spark):
    packets = read_table(spark, data_dir("sf0.001"), "packets")
    with pytest.raises(ValueError, match="ipTTL"):
        flows_by_specs(packets, {"ttl": {"key_features": ["ipTTL"]}})
