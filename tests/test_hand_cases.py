"""Hand-worked cases: six flows, timeouts, direction, mode ties, addresses, detector edges."""

from __future__ import annotations
from pyspark.sql import types as T

from flowsight.functions import ip_to_int, tcp_flags
from flowsight.operators import assembly, detectors, features, labels, stats
from flowsight.operators.enrich import enrich_flows
from flowsight.schemas import FLOW_SCHEMA, PACKET_SCHEMA

# Six made-up flows exercising IPv6 host merging, portless ICMP and lower-case flags.
SIX = [
    (1000, 1000, 0, "10.0.0.1", "10.0.0.9", 40001, 22, 1, 44, 6, "S"),
    (2000, 12000, 10000, "10.0.0.1", "10.0.0.9", 40002, 80, 4, 400, 6, "SA"),
    (3000, 23000, 20000, "10.0.0.1", "10.0.0.8", 40003, 80, 9, 9000, 6, "fspa"),
    (4000, 4999, 999, "10.0.0.2", "10.0.0.9", 40004, 8080, 3, 300, 6, "RA"),
    (5000, 5000, 0, "fe80::1", "10.0.0.9", None, None, 1, 64, 1, None),
    (6000, 16001, 10001, "fe80::2", "10.0.0.9", 40006, 53, 2, 1000, 17, None),
]
H1, H2, H8, H9 = 167772161, 167772162, 167772168, 167772169


def six(spark):
    return spark.createDataFrame(SIX, FLOW_SCHEMA)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_addresses(spark):
    df = spark.createDataFrame([("255.255.255.255",), ("256.0.0.1",), ("",), (None,),
                                ("10.0.0.1",), ("01.2.3.4",), ("1.2.3.4\n",)], "a string")
    got = [r[0] for r in df.select(ip_to_int("a")).collect()]
    assert got == [4294967295, 0, 0, 0, 167772161, 0, 0]


def test_flag_parsing(spark):
    df = spark.createDataFrame([("fspa",), ("",), (None,), ("SR",)], "f string")
    got = [tuple(r[0]) for r in df.select(tcp_flags("f")).collect()]
    assert got[0] == (True, True, True, False, True, False)
    assert got[1] == got[2] == (False,) * 6
    assert got[3] == (True, False, False, True, False, False)


def test_six_flow_statistics(spark):
    df = six(spark)
    assert rows(stats.destination_stats(df), "dst_ip_int", "unique_src_per_dst",
                "total_packets_to_dst", "total_bytes_to_dst") == [
        (H8, 1, 9, 9000), (H9, 3, 11, 1808)]
    assert rows(stats.source_stats(df), "src_ip_int", "unique_dst_per_src", "dst_port_diversity",
                "total_packets_from_src", "total_bytes_from_src") == [
        (0, 1, 1, 3, 1064), (H1, 2, 2, 14, 9444), (H2, 1, 1, 3, 300)]
    assert rows(stats.pair_stats(df), "src_ip_int", "dst_ip_int", "c3_dst_port_diversity",
                "c3_flow_count", "c3_successful_conns", "c3_failed_conns") == [
        (0, H9, 1, 2, 0, 0), (H1, H8, 1, 1, 1, 0), (H1, H9, 2, 2, 1, 1), (H2, H9, 1, 1, 0, 0)]
    assert stats.payload_quantile(df).first()["q75"] == 850.0
    assert rows(stats.service_stats(df), "src_ip_int", "c4_flows_from_src",
                "c4_long_flows_from_src", "c4_big_payload_flows_from_src") == [
        (0, 1, 1, 1), (H1, 3, 1, 1)]
    enriched = enrich_flows(df)
    assert enriched.count() == 6
    row4 = enriched.where("flowStartMilliseconds = 4000").first()
    assert (row4["c4_flows_from_src"], row4["c4_long_ratio_src"]) == (0, 0.0)
    matrix = features.feature_matrix(enriched)
    r4 = matrix.where("flowStartMilliseconds = 4000").first()
    assert (r4["avg_packet_size"], r4["packets_per_second"], r4["bytes_per_second"]) == (75, 3, 300)
    assert (r4["dst_per_src_ratio"], r4["src_per_dst_ratio"]) == (0.25, 0.25)
    assert matrix.where("flowStartMilliseconds = 5000").first()["is_well_known_port"] == 1.0
    assert [r[0] for r in labels.syn_probe(df).select("flowStartMilliseconds").collect()] == [1000]


def _packets(spark, times_s, directions=None):
    out = []
    for i, t in enumerate(times_s):
        forward = directions is None or directions[i]
        a, b = ("10.0.0.1", 1111), ("10.0.0.2", 80)
        s, d = (a, b) if forward else (b, a)
        out.append((i + 1, int(t * 1000), s[0], d[0], s[1], d[1], 6, 64, "A", 40))
    return spark.createDataFrame(out, PACKET_SCHEMA)


def test_both_timeouts(spark):
    pk = _packets(spark, [0, 600, 1000, 1200, 1800, 2300, 5000])
    starts = sorted({r[0] for r in assembly.split_active(pk).select("flow_start_ms").collect()})
    assert starts == [0, 1_200_000, 2_300_000, 5_000_000]
    flows = assembly.flow_records(pk)
    assert sorted(r[0] for r in flows.select("packetTotalCount").collect()) == [1, 1, 2, 3]
    # An idle gap of exactly the timeout stays in the session.
    sessions = assembly.split_idle(_packets(spark, [0, 1000, 2000.001]))
    assert sorted(r[0] for r in sessions.select("session_start_ms").collect()) == [0, 0, 2_000_001]


def test_direction_and_partitioning(spark):
    pk = _packets(spark, [10, 11], directions=[False, True])
    flow = assembly.flow_records(pk).first()
    assert (flow["sourceIPAddress"], flow["sourceTransportPort"]) == ("10.0.0.2", 80)
    assert flow["packetTotalCount"] == 2
    many = _packets(spark, [i * 7.5 for i in range(500)])
    a = sorted(map(tuple, assembly.flow_records(many).collect()))
    b = sorted(map(tuple, assembly.flow_records(many.repartition(7)).collect()))
    assert a == b and sum(r[7] for r in a) == 500


def _flood_keys(spark, groups):
    # One destination with 10,000 sources among groups that each have one source.
    rows_ = [(1, f"10.1.{i // 250}.{i % 250}", "10.9.9.9", 1, 80) for i in range(10_000)]
    rows_ += [(1, "10.2.0.1", f"10.8.{i // 250}.{i % 250}", 1, 80) for i in range(groups - 1)]
    return spark.createDataFrame(rows_, "flowStartMilliseconds long, sourceIPAddress string, "
                                 "destinationIPAddress string, sourceTransportPort int, "
                                 "destinationTransportPort int")


def test_flood_needs_enough_groups(spark):
    assert detectors.detect_flood(_flood_keys(spark, 1226)).where("Binary_Label = 1").count() == 0
    assert detectors.detect_flood(_flood_keys(spark, 1227)).where("Binary_Label = 1").count() == 10_000
    one = _flood_keys(spark, 1).limit(5)
    summary = {r["detector"]: r for r in detectors.detector_summary(one).collect()}
    assert summary["flood"]["threshold"] is None and summary["flood"]["flagged"] == 0


def _probes(spark, ports, flags="S"):
    return spark.createDataFrame(
        [(i, i, 0, "10.0.0.5", "10.0.0.6", 5000, p, 1, 44, 6, flags, "Normal")
         for i, p in enumerate(ports)],
        T.StructType(FLOW_SCHEMA.fields + [T.StructField("Attack_Type_enc", T.StringType())]))


def test_relabel_boundaries(spark):
    def c3(df):
        return labels.relabel_vertical_scans(df).where("Attack_Type_enc = 'C3'").count()
    assert c3(_probes(spark, list(range(1, 50)) + [1])) == 0
    assert c3(_probes(spark, list(range(1, 51)))) == 50
    assert c3(_probes(spark, list(range(1, 51)), flags="s")) == 0


def test_unknown_code_counts_as_attack(spark):
    df = spark.createDataFrame([(0,), (3,), (9,), (None,)], "code int")
    got = {r["code"]: (r["class"], r["Binary_Label"]) for r in labels.decode_labels(df).collect()}
    assert got == {0: ("Normal", 0), 3: ("C3", 1), 9: ("Unknown", 1), None: ("Unknown", 1)}
