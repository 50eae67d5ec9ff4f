"""Attack incidents against a brute-force grouping of rows made up for the test."""

from __future__ import annotations

import random

from flowsight.operators.incidents import attack_incidents

from conftest import assert_same_rows

SCHEMA = ("flowStartMilliseconds long, flowEndMilliseconds long, sourceIPAddress string, destinationIPAddress string, "
          "destinationTransportPort int, packetTotalCount long, octetTotalCount long, kind string")


def _brute_force(rows, gap):
    rows = [r for r in rows if r[7] not in ("Normal", None)]
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(rows):
            for j, b in enumerate(rows):
                linked = a[7] == b[7] and (a[2] == b[2] or a[3] == b[3]) and abs(a[0] - b[0]) <= gap
                if linked and label[j] < label[i]:
                    label[i], changed = label[j], True
    groups = {}
    for k, r in zip(label, rows):
        groups.setdefault(k, []).append(r)
    return [(g[0][7], min(r[0] for r in g), max(r[1] for r in g), len(g), len({r[2] for r in g}), len({r[3] for r in g}),
             len({r[4] for r in g} - {None}), sum(r[5] for r in g), sum(r[6] for r in g)) for g in groups.values()]


def test_incidents_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(150):
        start = rng.randrange(0, 60_000)
        rows.append((start, start + rng.randrange(500), f"s{rng.randrange(12)}", f"d{rng.randrange(12)}",
                     rng.choice([None, 22, 80]), rng.randrange(9), 40, rng.choice(["C1", "C3", "C3", "Normal", None])))
    rows += rows[:5]
    # Starts exactly one gap apart are linked, one more is too far; a source is no destination.
    rows += [(100_000, 1, "a", "x", 1, 1, 1, "C2"), (101_000, 1, "a", "y", 1, 1, 1, "C2"),
             (102_001, 1, "a", "z", 1, 1, 1, "C2"), (100_500, 1, "x", "q", 1, 1, 1, "C2")]
    got = attack_incidents(spark.createDataFrame(rows, SCHEMA), "kind", gap_ms=1000).collect()
    expected = _brute_force(rows, 1000)
    assert len(expected) > 20
    assert_same_rows(got, expected)


def test_no_attacks_give_no_incidents(spark):
    rows = spark.createDataFrame([(1, 2, "a", "b", None, 1, 1, "Normal")], SCHEMA)
    assert attack_incidents(rows, "kind").collect() == []
