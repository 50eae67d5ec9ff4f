"""Packets to bidirectional flows: conversation keys, idle and active timeouts, flow records.

A conversation is the set of packets sharing an unordered endpoint pair
{(source address, port), (destination address, port)}; protocol is not part
of it.  Inside a conversation packets are ordered by ``(ts_ms, packet_id)``.
A flow starts at the first packet, at a packet more than the idle timeout
after the previous one, and at the first packet more than the active timeout
after the current flow's start.

How it scales.  A window partitioned by conversation would put every packet
of a huge conversation into one task.  Instead time is cut into buckets of
width W = min(idle, active):

* A gap inside one bucket is shorter than W, so idle splits only happen
  between buckets, and sessions are found from one summary row per
  (conversation, bucket) — a small table however skewed the packets are.
* Flow starts are more than the active timeout apart, so each bucket holds
  at most one start; a packet belongs to its bucket's start if it is not
  earlier than it, else to the last start of an earlier bucket.  Packets are
  assigned by an equi-join on (conversation, bucket).
* Sessions no longer than the active timeout are one flow.  Only longer
  sessions need the chain of flow starts, in which each start depends on the
  one before.  Their distinct timestamps, at most one row per millisecond
  whatever the packet rate, are cut into blocks of many buckets.  For every
  timestamp that could be a block's first start, the block's own task finds
  the last start that follows from it.  One pass over these short maps then
  picks each block's real first start, and the blocks fill in the rest.  So
  an endless session is spread over as many tasks as it has blocks.

Flow aggregates (count, sum, min, max, bit-or of flags, first packet by
``min_by``) are all partial aggregates, so hot flows combine map-side.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.functions import flag_mask, flags_from_mask
from flowsight.operators.joins import join_statistics
from flowsight.schemas import (
    BYTES, DPORT, DST, END, DURATION, FLAGS, FLOW_COLUMNS, IDENTITY, PACKETS, PROTOCOL,
    SPORT, SRC, START)

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_S = 1000

# Internal conversation key: both endpoints with a NULL port stored as -1
# (ports are 0..65535), which also orders a NULL port before any number.
KEY = ["__a_addr", "__a_port", "__b_addr", "__b_port"]
_NO_PORT = -1


@dataclass(frozen=True)
class FlowSpec:
    """What to key flows on, which features to emit, and when flows expire.

    Mirrors the flow exporter's JSON specs: ``key_features``, ``features``,
    ``active_timeout`` and ``idle_timeout`` in seconds and ``bidirectional``.
    Features are column names or one-key dicts ``{"distinct"|"mode"|
    "modeCount": [column]}``; ``__timeWindow10s`` as a key field makes the
    flow key an epoch-aligned 10-second window.
    """
    key_features: tuple = (SRC, DST, SPORT, DPORT)
    features: tuple = tuple(FLOW_COLUMNS)
    active_timeout: float = TIMEOUT_S
    idle_timeout: float = TIMEOUT_S
    bidirectional: bool = True
    flags: str = "union"

    @classmethod
    def from_json(cls, text_or_dict) -> "FlowSpec":
        d = json.loads(text_or_dict) if isinstance(text_or_dict, str) else dict(text_or_dict)
        feats = tuple(f if isinstance(f, str) else json.dumps(f, sort_keys=True)
                      for f in d.get("features", FLOW_COLUMNS))
        return cls(key_features=tuple(d.get("key_features", (SRC, DST, SPORT, DPORT))),
                   features=feats,
                   active_timeout=float(d.get("active_timeout", TIMEOUT_S)),
                   idle_timeout=float(d.get("idle_timeout", TIMEOUT_S)),
                   bidirectional=bool(d.get("bidirectional", True)))


# --------------------------------------------------------------------------
# Conversation key


def _src_first(src: Column, sport: Column, dst: Column, dport: Column) -> Column:
    """True when (src, sport) <= (dst, dport): address by code point, then port, NULL first."""
    addr_lt = F.coalesce(src < dst, src.isNull() & dst.isNotNull())
    port_le = sport.isNull() | (dport.isNotNull() & (sport <= dport))
    return addr_lt | (src.eqNullSafe(dst) & port_le)


def conversation_key(packets: DataFrame, bidirectional: bool = True) -> DataFrame:
    """Adds end_a_address/end_a_port and end_b_address/end_b_port per packet.

    end_a is the lesser endpoint, so both directions share one key; with
    ``bidirectional=False`` end_a is simply the source.
    """
    src, sport, dst, dport = F.col(SRC), F.col(SPORT), F.col(DST), F.col(DPORT)
    first = _src_first(src, sport, dst, dport) if bidirectional else F.lit(True)
    return packets.withColumns({
        "end_a_address": F.when(first, src).otherwise(dst),
        "end_a_port": F.when(first, sport).otherwise(dport),
        "end_b_address": F.when(first, dst).otherwise(src),
        "end_b_port": F.when(first, dport).otherwise(sport),
    })


def _with_key(packets: DataFrame, bidirectional: bool = True) -> DataFrame:
    keyed = conversation_key(packets, bidirectional)
    return keyed.withColumns({
        "__a_addr": F.col("end_a_address"),
        "__a_port": F.coalesce(F.col("end_a_port"), F.lit(_NO_PORT)),
        "__b_addr": F.col("end_b_address"),
        "__b_port": F.coalesce(F.col("end_b_port"), F.lit(_NO_PORT)),
    }).drop("end_a_address", "end_a_port", "end_b_address", "end_b_port")


def _join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` with NULL equal to NULL, keeping the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"__r{c}") if c in cols else F.col(c)
                             for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"__r{c}")) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"__r{c}" for c in cols])


# --------------------------------------------------------------------------
# Sessions and flows


def _bucket_sessions(keyed: DataFrame, key: list[str], width_ms: int, idle_ms: int) -> DataFrame:
    """One row per (key, bucket) with its session number and the session's first and last ts."""
    buckets = keyed.groupBy(*key, "__bucket").agg(
        F.min("ts_ms").alias("__b_min"), F.max("ts_ms").alias("__b_max"))
    by_key = Window.partitionBy(*key).orderBy("__bucket")
    gap = F.col("__b_min") - F.lag("__b_max").over(by_key)
    buckets = buckets.withColumn(
        "__new", F.when(F.coalesce(gap > F.lit(idle_ms), F.lit(True)), 1).otherwise(0))
    buckets = buckets.withColumn(
        "__sess", F.sum("__new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy(*key, "__sess")
    return buckets.withColumns({
        "__s_first": F.min("__b_min").over(whole),
        "__s_last": F.max("__b_max").over(whole),
    }).drop("__new")


def _segments(batches: Iterator[pd.DataFrame], group: list[str],
              values: list[str]) -> Iterator[tuple[tuple, list[np.ndarray]]]:
    """The groups of sorted rows: their key and the arrays of their values, which must fit in memory."""
    key, parts = None, []
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf[group]
        change = (keys.ne(keys.shift()) & ~(keys.isna() & keys.shift().isna())).any(axis=1).to_numpy()
        bounds = np.flatnonzero(np.r_[True, change[1:], True])
        arrays = [pdf[v].to_numpy(dtype=np.int64) for v in values]
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = tuple(None if pd.isna(k) else k for k in keys.iloc[lo])
            if parts and own != key:
                yield key, [np.concatenate(p) for p in zip(*parts)]
                parts = []
            key = own
            parts.append([a[lo:hi] for a in arrays])
    if parts:
        yield key, [np.concatenate(p) for p in zip(*parts)]


def _framed(rows: Iterator[tuple[tuple, dict[str, np.ndarray]]], group: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of many groups' results with the groups' keys."""
    keys, found, size = [], [], 0

    def frame() -> pd.DataFrame:
        counts = [len(next(iter(f.values()))) for f in found]
        named = {c: pd.Series([k[i] for k in keys], dtype=object).repeat(counts).to_numpy() for i, c in enumerate(group)}
        return pd.DataFrame({**named, **{c: np.concatenate([f[c] for f in found]) for c in found[0]}})

    for key, values in rows:
        keys.append(key)
        found.append(values)
        size += len(next(iter(values.values())))
        if size >= 10_000:
            yield frame()
            keys, found, size = [], [], 0
    if size:
        yield frame()


def _last_starts(group: list[str], active_ms: int, block_ms: int):
    """Per block and each timestamp that could be its first flow start: the last start that follows from it.

    A start of an earlier block lies before this one, so the first start here is no
    later than the first timestamp beyond the active timeout.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def maps():
            for key, (ts,) in _segments(batches, group, ["ts_ms"]):
                until = int(np.searchsorted(ts, key[-1] * block_ms + active_ms, side="right")) + 1
                last = np.arange(min(until, len(ts)))
                while True:
                    onward = np.searchsorted(ts, ts[last] + active_ms, side="right")
                    if (onward == len(ts)).all():
                        break
                    last = np.where(onward < len(ts), onward, last)
                yield key, {"__first": ts[:len(last)], "__last": ts[last]}
        yield from _framed(maps(), group)
    return run


def _first_starts(group: list[str], active_ms: int):
    """The real first flow start of each block, from the maps of a session's blocks in their order."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def picked():
            session, before = None, None
            for key, (first, last) in _segments(batches, group, ["__first", "__last"]):
                if key[:-1] != session:
                    session, before = key[:-1], None
                at = 0 if before is None else int(np.searchsorted(first, before + active_ms, side="right"))
                if at < len(first):
                    before = last[at]
                    yield key, {"__first": first[at: at + 1]}
        yield from _framed(picked(), group)
    return run


def _chain(group: list[str], active_ms: int):
    """All flow starts of a block whose first timestamp is one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def starts():
            for key, (ts,) in _segments(batches, group, ["ts_ms"]):
                at, found = 0, []
                while at < len(ts):
                    found.append(ts[at])
                    at = int(np.searchsorted(ts, ts[at] + active_ms, side="right"))
                yield key, {"__start": np.array(found, dtype=np.int64)}
        yield from _framed(starts(), group)
    return run


def _flow_starts(stamps: DataFrame, session: list[str], active_ms: int, block_ms: int) -> DataFrame:
    """The flow starts (``__start``) of long sessions, from their distinct timestamps."""
    block = [*session, "__block"]
    keys = [f for f in stamps.schema.fields if f.name in session] + [T.StructField("__block", T.LongType())]
    number = lambda *names: T.StructType(keys + [T.StructField(n, T.LongType()) for n in names])
    cut = stamps.select(*session, "ts_ms", F.floor(F.col("ts_ms") / F.lit(block_ms)).cast("long").alias("__block"))
    maps = (cut.repartition(*block).sortWithinPartitions(*block, "ts_ms")
            .mapInPandas(_last_starts(block, active_ms, block_ms), number("__first", "__last")))
    firsts = (maps.repartition(*session).sortWithinPartitions(*block, "__first")
              .mapInPandas(_first_starts(block, active_ms), number("__first")))
    return (_join_on(cut, firsts, block).where("ts_ms >= __first").repartition(*block)
            .sortWithinPartitions(*block, "ts_ms").mapInPandas(_chain(block, active_ms), number("__start"))
            .drop("__block"))


def assign_flows(packets: DataFrame, idle_timeout: float = TIMEOUT_S,
                 active_timeout: float = TIMEOUT_S, bidirectional: bool = True,
                 key: list[str] | None = None, block_buckets: int = 32) -> DataFrame:
    """Adds ``__flow_start``, ``__session_start`` and the conversation key to every packet.

    ``block_buckets`` buckets of a long session go to one task.
    """
    idle_ms, active_ms = int(round(idle_timeout * 1000)), int(round(active_timeout * 1000))
    width = max(1, min(idle_ms, active_ms))
    keyed = _with_key(packets, bidirectional) if key is None else packets
    key = KEY if key is None else key
    keyed = keyed.withColumn("__bucket", F.floor(F.col("ts_ms") / F.lit(width)).cast("long"))

    buckets = _bucket_sessions(keyed, key, width, idle_ms)
    long_sessions = F.col("__s_last") - F.col("__s_first") > F.lit(active_ms)

    # Only long sessions have more than one flow start.
    long_buckets = buckets.where(long_sessions).select(*key, "__bucket", "__sess")
    stamps = _join_on(keyed.select(*key, "__bucket", "ts_ms"), long_buckets,
                      key + ["__bucket"]).select(*key, "__sess", "ts_ms").distinct()
    starts = (_flow_starts(stamps, [*key, "__sess"], active_ms, width * block_buckets)
              .withColumn("__bucket", F.floor(F.col("__start") / F.lit(width)).cast("long"))
              .drop("__sess"))

    per_bucket = _join_on(buckets, starts, key + ["__bucket"], "left")
    per_bucket = per_bucket.withColumn(
        "__start_here",
        F.when(long_sessions, F.col("__start"))
        .when(F.col("__b_min") == F.col("__s_first"), F.col("__s_first")))
    by_key = Window.partitionBy(*key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn(
        "__start_before", F.last("__start_here", ignorenulls=True).over(by_key))
    per_bucket = per_bucket.select(*key, "__bucket", "__start_here", "__start_before",
                                   F.col("__s_first").alias("__session_start"))

    out = _join_on(keyed, per_bucket, key + ["__bucket"])
    here = F.col("__start_here")
    return out.withColumn(
        "__flow_start",
        F.when(here.isNotNull() & (F.col("ts_ms") >= here), here).otherwise(F.col("__start_before"))
    ).drop("__bucket", "__start_here", "__start_before")


def split_idle(packets: DataFrame, timeout: float = TIMEOUT_S) -> DataFrame:
    """packet_id and session_start_ms: the first ts of the packet's idle-timeout session."""
    keyed = _with_key(packets).withColumn(
        "__bucket", F.floor(F.col("ts_ms") / F.lit(int(timeout * 1000))).cast("long"))
    buckets = _bucket_sessions(keyed, KEY, int(timeout * 1000), int(timeout * 1000))
    out = _join_on(keyed, buckets.select(*KEY, "__bucket", "__s_first"), KEY + ["__bucket"])
    return out.select("packet_id", F.col("__s_first").alias("session_start_ms"))


def split_active(packets: DataFrame, idle_timeout: float = TIMEOUT_S,
                 active_timeout: float = TIMEOUT_S) -> DataFrame:
    """packet_id and flow_start_ms under both timeouts."""
    return assign_flows(packets, idle_timeout, active_timeout).select(
        "packet_id", F.col("__flow_start").alias("flow_start_ms"))


def flow_records(packets: DataFrame, flags: str = "union", idle_timeout: float = TIMEOUT_S,
                 active_timeout: float = TIMEOUT_S, bidirectional: bool = True,
                 within: tuple[str, ...] = ()) -> DataFrame:
    """The 11 exported flow columns, one row per flow.

    Counts cover both directions, addresses and ports follow the first
    packet's direction, protocol is the first packet's and flags are the
    upper-case union in FSRPAU order (NULL if none), or with
    ``flags="first"`` the first packet's flag text as written.  Packets that
    differ in the columns ``within`` never share a flow; these columns come first.

    The conversation key already holds both endpoints.  So the first packet only
    gives one number, its protocol and direction, and the aggregation can hash.
    """
    if flags not in ("union", "first"):
        raise ValueError("flags must be 'union' or 'first'")
    key = [*within, *KEY]
    assigned = assign_flows(_with_key(packets, bidirectional), idle_timeout, active_timeout, key=key)
    forward = (_src_first(F.col(SRC), F.col(SPORT), F.col(DST), F.col(DPORT)) if bidirectional
               else F.lit(True))
    # NULL protocol counts as -1, so the number is never NULL or negative.
    facts = (F.coalesce(F.col(PROTOCOL), F.lit(-1)) + 1) * 2 + forward.cast("int")
    at_start = F.when(F.col("ts_ms") == F.col("__flow_start"), F.col("packet_id"))
    aggregates = [
        F.min("ts_ms").alias(START), F.max("ts_ms").alias(END),
        F.count(F.lit(1)).alias(PACKETS),
        F.coalesce(F.sum(BYTES), F.lit(0)).cast("long").alias(BYTES),
        F.min_by(facts, at_start).alias("__facts")]
    if flags == "union":
        aggregates.append(F.bit_or(flag_mask(FLAGS)).alias("__mask"))
    else:
        aggregates.append(F.min_by(FLAGS, at_start).alias(FLAGS))
    flows = assigned.groupBy(*key, "__flow_start").agg(*aggregates)
    a_first = F.col("__facts") % 2 == 1

    def port(column: str) -> Column:
        return F.nullif(F.col(column), F.lit(_NO_PORT))

    return flows.select(
        *within, F.col(START), F.col(END), (F.col(END) - F.col(START)).alias(DURATION),
        F.when(a_first, F.col("__a_addr")).otherwise(F.col("__b_addr")).alias(SRC),
        F.when(a_first, F.col("__b_addr")).otherwise(F.col("__a_addr")).alias(DST),
        F.when(a_first, port("__a_port")).otherwise(port("__b_port")).alias(SPORT),
        F.when(a_first, port("__b_port")).otherwise(port("__a_port")).alias(DPORT),
        F.col(PACKETS), F.col(BYTES),
        F.nullif(F.floor(F.col("__facts") / 2).cast("int") - 1, F.lit(-1)).alias(PROTOCOL),
        (flags_from_mask("__mask") if flags == "union" else F.col(FLAGS)).alias(FLAGS))


def flow_keys(packets: DataFrame, idle_timeout: float = TIMEOUT_S,
              active_timeout: float = TIMEOUT_S) -> DataFrame:
    """Flow identities only: start, and source/destination address and port of the first packet."""
    return flow_records(packets, idle_timeout=idle_timeout,
                        active_timeout=active_timeout).select(*IDENTITY)


def packets_of_flows(packets: DataFrame, flows: DataFrame, size: str) -> DataFrame:
    """The packets that belong to the given ``flows``, in either direction, with the flows' further columns.

    ``flows`` are some of those that ``flow_records`` makes of all ``packets``, by their
    identity.  ``size`` names their packet count; flows with very many packets are not
    gathered in one task.
    """
    more = [c for c in flows.columns if c not in (*IDENTITY, size)]
    wanted = _with_key(flows).select(*KEY, F.col(START).alias("__flow_start"), F.col(size).alias("__size"), *more)
    key = [*KEY, "__flow_start"]
    found = join_statistics(assign_flows(packets).select(*packets.columns, *key),
                            wanted.withColumn("__found", F.lit(True)), key, "__size")
    return found.where("__found").select(*packets.columns, *more)


# --------------------------------------------------------------------------
# General spec-driven aggregation


def _spec_key(spec: FlowSpec) -> dict[str, Column]:
    """Key columns of a packet under a spec, equal for both directions if the spec folds them.

    A field whose counterpart is not in the key, such as a destination port
    without the source port, compares as written.
    """
    fields = set(spec.key_features)
    unknown = fields - {SRC, DST, SPORT, DPORT, PROTOCOL}
    if unknown or not fields:
        raise ValueError(f"flow keys must be addresses, ports or the protocol, not {sorted(unknown)}")
    value = {f: F.coalesce(F.col(f), F.lit(_NO_PORT)) if f in (SPORT, DPORT, PROTOCOL) else F.col(f)
             for f in fields}
    pairs = [p for p in ((SRC, DST), (SPORT, DPORT)) if spec.bidirectional and fields.issuperset(p)]
    if pairs:
        source, target = (F.struct(*[value[p[end]].alias(f"f{i}") for i, p in enumerate(pairs)])
                          for end in (0, 1))
        forward = source <= target
        for a, b in pairs:
            value[a], value[b] = (F.when(forward, value[a]).otherwise(value[b]),
                                  F.when(forward, value[b]).otherwise(value[a]))
    return {f"__key_{f}": value[f] for f in sorted(fields)}


def aggregate_flows(packets: DataFrame, spec: FlowSpec | dict | str) -> DataFrame:
    """Flows or windows as a flow spec describes them.

    The key is any choice of addresses, ports and protocol, cut by both timeouts
    and with or without direction folding; the features are any of the 11 flow
    columns.  Fields that are not in the key are those of the flow's first packet.
    Or the key is a destination with a 10-second window, and the features are
    ``flowStartSeconds``, per-field ``distinct``, ``mode`` and ``modeCount``
    and ``packetTotalCount``.
    """
    from flowsight.operators.profile import profile_by_spec

    if not isinstance(spec, FlowSpec):
        spec = FlowSpec.from_json(spec)
    if "__timeWindow10s" in spec.key_features:
        return profile_by_spec(packets, spec)
    unknown = [f for f in spec.features if f not in FLOW_COLUMNS]
    if unknown:
        raise ValueError(f"unsupported flow features: {unknown}")
    if set(spec.key_features) == {SRC, DST, SPORT, DPORT}:
        return flow_records(packets, spec.flags, spec.idle_timeout, spec.active_timeout,
                            spec.bidirectional).select(*spec.features)
    key = _spec_key(spec)
    assigned = assign_flows(packets.withColumns(key), spec.idle_timeout, spec.active_timeout, key=list(key))
    first = F.min_by(F.struct(SRC, DST, SPORT, DPORT, PROTOCOL, FLAGS), F.struct("ts_ms", "packet_id"))
    flows = assigned.groupBy(*key, "__flow_start").agg(
        F.min("ts_ms").alias(START), F.max("ts_ms").alias(END),
        F.count(F.lit(1)).alias(PACKETS),
        F.coalesce(F.sum(BYTES), F.lit(0)).cast("long").alias(BYTES),
        flags_from_mask(F.bit_or(flag_mask(FLAGS))).alias("__flags"), first.alias("__first"))
    flags = F.col("__flags") if spec.flags == "union" else F.col("__first")[FLAGS]
    return flows.select(
        START, END, (F.col(END) - F.col(START)).alias(DURATION),
        *[F.col("__first")[c].alias(c) for c in (SRC, DST, SPORT, DPORT, PROTOCOL)],
        PACKETS, BYTES, flags.alias(FLAGS)).select(*spec.features)


def flows_by_specs(packets: DataFrame, specs: dict[str, FlowSpec | dict | str]) -> DataFrame:
    """The flows of several named specs in one table.

    One row per spec and flow: spec, the addresses, destination port and protocol as far as
    they are in the spec's key (else NULL), first and last time, packets and bytes.
    """
    parts = []
    for name, given in specs.items():
        spec = given if isinstance(given, FlowSpec) else FlowSpec.from_json(given)
        spec = replace(spec, features=(SRC, DST, DPORT, PROTOCOL, START, END, PACKETS, BYTES))
        outside = [c for c in (SRC, DST, DPORT, PROTOCOL) if c not in spec.key_features]
        flows = aggregate_flows(packets, spec)
        parts.append(flows.withColumns({c: F.lit(None).cast(flows.schema[c].dataType) for c in outside})
                     .select(F.lit(name).alias("spec"), *spec.features))
    return reduce(DataFrame.unionByName, parts)
