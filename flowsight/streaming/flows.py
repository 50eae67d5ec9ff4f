"""Bidirectional flow records from a packet stream, each flow emitted once when it expires.

Packets may arrive out of order.  Event time is ``ts_ms``; packets older than
the watermark (latest event time seen minus the allowed lateness) are
dropped.  The state holds the packets of flows that are not yet final,
pre-aggregated per conversation and distinct millisecond (count, bytes, flag
bits and the first packet of that millisecond).  Conversations are dealt into
``PARTS`` parts, each handled as a whole, because a call per conversation costs
far more than its few packets.  A part is kept in buckets of time: packets touch
the buckets that they fall into, and expiry those before the watermark.

A flow with start s and last packet L is final once the watermark W passes
min(L + idle, s + active): every packet still to come has ts >= W, so it can
neither join the flow nor change its start.  A timer wakes the part
when its first open flow may expire; then final flows are emitted and their
packets removed.  Rows whose endpoints are all NULL only
advance event time (punctuation, e.g. to flush every flow at the end of a
finite input).
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from flowsight.functions import flag_mask
from flowsight.operators.assembly import KEY, TIMEOUT_S, _with_key
from flowsight.schemas import (
    BYTES, DPORT, DST, FLAGS, FLOW_COLUMNS, FLOW_SCHEMA, PROTOCOL, SPORT, SRC, START)

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_LATENESS = "1 hour"
_FIRST = [SRC, DST, SPORT, DPORT, PROTOCOL]
_CELL = ["conversation", "ts_ms", "packet_id", "n", "bytes", "mask", *_FIRST]
BUCKET_MS = 100_000
PARTS = 1024
NO_PART = -1  # of rows without endpoints
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_FLAG_LETTERS = "FSRPAU"


def _pack(cells: dict[str, np.ndarray]) -> bytes:
    return pickle.dumps(cells, protocol=pickle.HIGHEST_PROTOCOL)


def _unpack(blob: bytes) -> dict[str, np.ndarray]:
    return pickle.loads(blob)


def _columns(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
    return {c: pdf[c].to_numpy() for c in _CELL}


def _per_millisecond(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Packets (or earlier cells) folded to one cell per conversation and distinct ts_ms, in this order.

    A cell keeps the count, the bytes and the flag bits of its millisecond
    and the fields of its first packet by packet_id.
    """
    cols = {c: np.concatenate([p[c] for p in parts]) for c in _CELL}
    talk = pd.factorize(cols["conversation"])[0]
    order = np.lexsort((cols["packet_id"].astype(np.int64), cols["ts_ms"].astype(np.int64), talk))
    cols, talk = {c: v[order] for c, v in cols.items()}, talk[order]
    ts = cols["ts_ms"].astype(np.int64)
    first = np.flatnonzero(np.r_[True, (ts[1:] != ts[:-1]) | (talk[1:] != talk[:-1])])
    cells = {c: cols[c][first] for c in _CELL}
    cells["ts_ms"] = ts[first]
    cells["n"] = np.add.reduceat(cols["n"].astype(np.int64), first)
    cells["bytes"] = np.add.reduceat(cols["bytes"].astype(np.int64), first)
    cells["mask"] = np.bitwise_or.reduceat(cols["mask"].astype(np.int64), first)
    return cells


def _flow_heads(talk: np.ndarray, ts: np.ndarray, idle_ms: int, active_ms: int) -> np.ndarray:
    """Where flows begin under both timeouts, in cells sorted by conversation and time."""
    heads = np.flatnonzero(np.r_[True, (talk[1:] != talk[:-1]) | (ts[1:] - ts[:-1] > idle_ms)])
    ends = np.r_[heads[1:], len(ts)]
    more = []
    for at, end in zip(*(part[ts[ends - 1] - ts[heads] > active_ms].tolist() for part in (heads, ends))):
        while (at := at + int(np.searchsorted(ts[at:end], ts[at] + active_ms, side="right"))) < end:
            more.append(at)
    return np.sort(np.r_[heads, np.array(more, np.int64)])


def _flag_text(mask: int) -> str | None:
    text = "".join(ch for i, ch in enumerate(_FLAG_LETTERS) if mask & (1 << i))
    return text or None


def _some(cells: dict[str, np.ndarray], which: np.ndarray) -> dict[str, np.ndarray]:
    return {c: v[which] for c, v in cells.items()}


class FlowAssembler(StatefulProcessor):
    """The open flows of a part of the conversations."""

    def __init__(self, idle_ms: int, active_ms: int, tell_time: bool):
        self.idle_ms, self.active_ms, self.tell_time = idle_ms, active_ms, tell_time

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buckets = handle.getMapState("buckets", "bucket long", "cells binary")
        self.next = handle.getValueState("next", "timer long")

    def close(self) -> None:
        pass

    def _wake(self, timer: int) -> None:
        known = self.next.get()
        if known and known[0] != timer:
            self.handle.deleteTimer(known[0])
        if not known or known[0] != timer:
            self.handle.registerTimer(timer)
            self.next.update((timer,))

    def _clock(self, watermark: int) -> Iterator[pd.DataFrame]:
        """Tells the watermark, and again whenever it moves."""
        if self.tell_time:
            self._wake(max(watermark, 0) + 1)
            yield pd.DataFrame({c: [max(watermark, 0) if c == START else None] for c in FLOW_COLUMNS})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        if key[0] == NO_PART:
            for _ in rows:
                pass
            yield from self._clock(watermark)
            return
        parts = [p for p in (_columns(pdf.loc[pdf["ts_ms"] >= watermark]) for pdf in rows) if len(p["ts_ms"])]
        if not parts:
            return
        cells = _per_millisecond(parts)
        bucket = cells["ts_ms"] // BUCKET_MS
        for place in np.unique(bucket).tolist():
            new, old = _some(cells, bucket == place), self.buckets.getValue((place,))
            self.buckets.updateValue((place,), (_pack(_per_millisecond([_unpack(old[0]), new]) if old else new),))
        timer, known = int(cells["ts_ms"].min()) + min(self.idle_ms, self.active_ms) + 1, self.next.get()
        if not known or timer < known[0]:
            self._wake(timer)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark, known = timerValues.getCurrentWatermarkInMs(), self.next.get()
        if not known or known[0] != expiredTimerInfo.getExpiryTimeInMs():
            return
        self.next.clear()
        if key[0] == NO_PART:
            yield from self._clock(watermark)
            return
        places = sorted(k[0] for k in self.buckets.keys())
        # Packets of final flows are older than the watermark.
        old = [p for p in places if p * BUCKET_MS < watermark]
        # What lies in later buckets can expire at this time at the earliest.
        timers = [p * BUCKET_MS + min(self.idle_ms, self.active_ms) + 1 for p in places[len(old):][:1]]
        if old:
            cells = _per_millisecond([_unpack(self.buckets.getValue((p,))[0]) for p in old])
            ts = cells["ts_ms"]
            heads = _flow_heads(pd.factorize(cells["conversation"])[0], ts, self.idle_ms, self.active_ms)
            sizes = np.diff(np.r_[heads, len(ts)])
            expiry = np.minimum(ts[heads + sizes - 1] + self.idle_ms, ts[heads] + self.active_ms)
            final = expiry < watermark
            done, bucket = np.repeat(final, sizes), ts // BUCKET_MS
            if final.any():
                yield _finished(_some(cells, done), np.cumsum(sizes[final]) - sizes[final])
            for place in np.unique(bucket[done]).tolist():
                kept = (bucket == place) & ~done
                if kept.any():
                    self.buckets.updateValue((place,), (_pack(_some(cells, kept)),))
                else:
                    self.buckets.removeKey((place,))
            timers += (expiry[~final] + 1).tolist()
        if timers:
            self._wake(min(timers))


def _finished(cells: dict[str, np.ndarray], heads: np.ndarray) -> pd.DataFrame:
    """The flow rows of the cells of final flows, which begin at ``heads``."""
    ts = cells["ts_ms"]
    tails = np.r_[heads[1:], len(ts)] - 1
    return pd.DataFrame({
        "flowStartMilliseconds": ts[heads], "flowEndMilliseconds": ts[tails],
        "flowDurationMilliseconds": ts[tails] - ts[heads],
        SRC: cells[SRC][heads], DST: cells[DST][heads],
        SPORT: pd.array(cells[SPORT][heads], "Int32"), DPORT: pd.array(cells[DPORT][heads], "Int32"),
        "packetTotalCount": np.add.reduceat(cells["n"], heads),
        "octetTotalCount": np.add.reduceat(cells["bytes"], heads),
        PROTOCOL: pd.array(cells[PROTOCOL][heads], "Int32"),
        FLAGS: [_flag_text(int(m)) for m in np.bitwise_or.reduceat(cells["mask"], heads)],
    })[FLOW_COLUMNS]


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk, in a store with keys and timers."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before) if before else spark.conf.unset(_PROVIDER)


def stream_flow_records(packets: DataFrame, lateness: str = DEFAULT_LATENESS,
                        idle_timeout: float = TIMEOUT_S,
                        active_timeout: float = TIMEOUT_S, tell_time: bool = False) -> DataFrame:
    """A streaming DataFrame of finished flows (the 11 flow columns), append mode.

    Start its query inside ``keyed_state``.

    With ``tell_time``, and once a row without endpoints has arrived, each move of the
    watermark also gives a row with the watermark as its start and NULLs elsewhere: all
    flows that expired before it are out.
    """
    part = F.when(F.col(KEY[0]).isNull() & F.col(KEY[2]).isNull(), NO_PART).otherwise(F.pmod(F.xxhash64(*KEY), F.lit(PARTS)))
    keyed = _with_key(packets).select(
        part.cast("int").alias("part"), F.to_json(F.array(*[F.col(c).cast("string") for c in KEY])).alias("conversation"),
        "packet_id", "ts_ms", *_FIRST,
        F.lit(1).cast("long").alias("n"),
        F.coalesce(F.col(BYTES), F.lit(0)).cast("long").alias("bytes"),
        flag_mask(FLAGS).cast("long").alias("mask"),
        F.timestamp_millis(F.col("ts_ms")).alias("__event_time"))
    watermarked = keyed.withWatermark("__event_time", lateness)
    return watermarked.groupBy("part").transformWithStateInPandas(
        FlowAssembler(int(idle_timeout * 1000), int(active_timeout * 1000), tell_time),
        outputStructType=FLOW_SCHEMA, outputMode="append", timeMode="eventTime")


def start_flow_records(packets: DataFrame, output_dir: str, checkpoint_dir: str,
                       lateness: str = DEFAULT_LATENESS, trigger: dict | None = None):
    """Starts the query appending finished flows as Parquet, exactly once per flow.

    The checkpoint folder keeps offsets and state, so a stopped query
    restarts where it left off without losing or repeating flows.
    """
    writer = (stream_flow_records(packets, lateness).writeStream.format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    with keyed_state(packets.sparkSession):
        return writer.start()
