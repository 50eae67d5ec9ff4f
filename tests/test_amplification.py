"""Unasked replies of UDP services against a plain search through all packets."""

from __future__ import annotations

import ipaddress
from collections import defaultdict

import pytest

from flowsight.functions.ports import SERVICE_PORTS
from flowsight.operators.amplification import amplification_victims
from flowsight.schemas import BYTES, DPORT, DST, PACKET_SCHEMA, PROTOCOL, SPORT, SRC

from conftest import data_dir


def _plain(address):
    try:
        return str(ipaddress.IPv6Address(address))
    except ValueError:
        return address


def _searched(packets) -> set:
    udp = [(p["ts_ms"], _plain(p[SRC]), p[SPORT], _plain(p[DST]), p[DPORT], p[BYTES]) for p in packets if p[PROTOCOL] == 17]
    sent = defaultdict(list)
    for ts, *way, _ in udp:
        sent[tuple(way)].append(ts)
    rows = defaultdict(lambda: [set(), 0, 0, 0, 0])
    for ts, src, sport, dst, dport, size in udp:
        if sport in SERVICE_PORTS:
            row = rows[dst, sport]
            unasked = not any(ts - 1_000_000 <= t <= ts for t in sent[dst, dport, src, sport])
            row[0].add(src)
            for i, more in enumerate((1, size, unasked, unasked * size), 1):
                row[i] += more
    return {(*key, len(r[0]), *r[1:], sum(p[5] for p in udp if (p[1], p[4]) == key)) for key, r in rows.items()}


def _packet(number, ts, src, sport, dst, dport, size=100, protocol=17):
    return (number, ts, src, dst, sport, dport, protocol, 64, None, size)


def test_requests_count_for_their_time_in_both_spellings_of_an_address(spark):
    rows = [
        _packet(1, 999_999, "10.0.0.1", 4000, "9.9.9.9", 53, 60),
        _packet(2, 999_999, "9.9.9.9", 53, "10.0.0.1", 4000),       # at the same time
        _packet(3, 1_999_999, "9.9.9.9", 53, "10.0.0.1", 4000),     # the last moment that the request covers
        _packet(4, 2_000_000, "9.9.9.9", 53, "10.0.0.1", 4000),     # too late
        _packet(5, 999_998, "9.9.9.9", 53, "10.0.0.1", 4000),       # too early
        _packet(6, 5, "2001:DB8:0:0:0:0:0:1", 123, "2001:db8::2", 123),  # both a reply and a request
        _packet(7, 6, "2001:db8::2", 123, "2001:db8::1", 123),
        _packet(8, 6, "8.8.8.8", 53, "10.0.0.1", None),
        _packet(9, 5, "10.0.0.1", None, "8.8.8.8", 53),
        _packet(10, 6, "8.8.4.4", 53, "10.0.0.1", 1),
        _packet(10, 6, "8.8.4.4", 53, "10.0.0.1", 1),
        _packet(11, 6, "8.8.4.4", 53, "10.0.0.1", 1, protocol=6),
    ]
    packets = spark.createDataFrame(rows, PACKET_SCHEMA)
    got = {tuple(r) for r in amplification_victims(packets).collect()}
    assert got == {("10.0.0.1", 53, 3, 7, 700, 4, 400, 160), ("2001:db8::2", 123, 1, 1, 100, 1, 100, 100),
                   ("2001:db8::1", 123, 1, 1, 100, 0, 0, 100)}
    assert got == _searched(packets.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_a_search_through_all_packets(spark, folder):
    packets = spark.read.parquet(f"{data_dir(folder)}/packets.parquet")
    got = amplification_victims(packets).collect()
    assert {tuple(r) for r in got} == _searched(packets.collect()) and got


def test_no_packets(spark):
    assert amplification_victims(spark.createDataFrame([], PACKET_SCHEMA)).collect() == []
