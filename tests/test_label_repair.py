"""Stray labels and detector thresholds on labelled flows."""

from __future__ import annotations

from flowsight.operators.detectors import threshold_tradeoffs
from flowsight.operators.labels import join_labels, relabel_vertical_scans
from flowsight.operators.strays import recover_stray_labels, recovered_labels
from flowsight.schemas import DPORT, DST, FLOW_SCHEMA, LABEL, LABEL_SCHEMA, SRC
from flowsight.tables import read_table

from conftest import assert_same_rows, data_dir


def test_closest_flow_wins(spark):
    def flow(start, source, target, port):
        return (start, start, 0, source, target, port, 80, 1, 44, 6, "S")

    flows = spark.createDataFrame([
        flow(1000, "fd00:7c1:0::fa2", "10.0.0.1", 5), flow(1900, "fd00:7c1::fa2", "10.0.0.1", 5),
        flow(5000, "10.0.0.2", "10.0.0.1", None), flow(5400, "10.0.0.2", "10.0.0.1", None),
        flow(9000, "10.0.0.3", "10.0.0.1", 7)], FLOW_SCHEMA)
    long_form = "FD00:07c1:0000:0000:0000:0000:0000:0fa2"
    labels = spark.createDataFrame([
        (1500, long_form, "10.0.0.1", 5, 80, "C1"), (1500, long_form, "10.0.0.1", 5, 80, "C1"),
        (500, long_form, "10.0.0.1", 5, 80, "C2"), (499, long_form, "10.0.0.1", 5, 80, "C2"),
        (5200, "10.0.0.2", "10.0.0.1", None, 80, None), (5200, "10.0.0.2", "10.0.0.1", 1, 80, "C3"),
        (9000, "10.0.0.3", "10.0.0.1", 7, 80, "C3")], LABEL_SCHEMA)
    found = recover_stray_labels(labels, flows)
    assert_same_rows(found.select("flowStartMilliseconds", LABEL, "offset_ms", "flow_source").collect(), [
        (1500, "C1", 400, "fd00:7c1::fa2"), (1500, "C1", 400, "fd00:7c1::fa2"),
        (500, "C2", 500, "fd00:7c1:0::fa2"), (499, "C2", None, None),
        (5200, None, -200, "10.0.0.2"), (5200, "C3", None, None)])


def test_recovered_labels_join(spark):
    flows, labels = (read_table(spark, data_dir("odd"), t) for t in ("flows", "flow_labels"))
    found = recovered_labels(recover_stray_labels(labels, flows)).distinct()
    assert found.count() > 0
    assert join_labels(found, flows.distinct()).count() >= found.count()


def test_tradeoffs_match_brute_force(spark):
    flows, labels = (read_table(spark, data_dir("odd"), t) for t in ("flows", "flow_labels"))
    labelled = relabel_vertical_scans(join_labels(labels, flows))
    rows = [r.asDict() for r in labelled.collect()]
    got = threshold_tradeoffs(labelled, LABEL).collect()
    expected = []
    for name, attack, keys, value in (("flood", "C1", [DST], SRC), ("horizontal_scan", "C2", [SRC, DPORT], DST),
                                      ("vertical_scan", "C3", [SRC, DST], DPORT)):
        groups = {}
        for r in rows:
            key = tuple(r[k] for k in keys)
            if None not in key:
                groups.setdefault(key, set()).update({r[value]} - {None})
        for cut in {len(g) for g in groups.values()}:
            flagged = [r[LABEL] == attack for r in rows if len(groups.get(tuple(r[k] for k in keys), ())) >= cut
                       and tuple(r[k] for k in keys) in groups]
            hits = sum(flagged)
            expected.append((name, cut, hits, len(flagged) - hits, sum(r[LABEL] == attack for r in rows) - hits))
    assert_same_rows([(r.detector, r.cut, r.tp, r.fp, r.fn) for r in got], expected)
    for name in ("flood", "horizontal_scan", "vertical_scan"):
        own = [r for r in got if r.detector == name]
        assert [r.cut for r in own if r.is_best] == [max(own, key=lambda r: (r.f1, r.cut)).cut]
