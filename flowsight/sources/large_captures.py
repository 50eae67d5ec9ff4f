"""Capture files of any size, each decoded by many tasks.

A capture has no marks between its records: each one tells only how long it is.  So a
file is cut into ranges of bytes, and every range looks for places near its beginning
from where plausible records lead to its end.  One short pass per file then follows the
records from range to range, which shows where each range's first record really
starts.  Where the guess failed, this pass walks through the range itself.  So the
packets never depend on how a file was cut, whatever its payload looks like.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.sources.captures import CHUNK_RECORDS, PACKET_FIELDS, _PAD, _decode_records, _header, _records

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 64 << 20
HEADER_BYTES = 24
LEAST_FRAME = 14  # of Ethernet; shorter ones are not taken for a record when guessing
MOST_SAVED = 1 << 18
RANGES = "path string, length long, number long"
STARTS = "path string, number long, first long, next long"
LARGE_FIELDS = T.StructType([T.StructField("path", T.StringType()), T.StructField("file", T.StringType()),
                             T.StructField("record_offset", T.LongType()), *PACKET_FIELDS.fields[2:]])


def _read(path: str, start: int, size: int) -> bytes:
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as f:
        return f.read_at(min(size, max(0, f.size() - start)), start)


def walk(data: bytes, base: int, pos: int, until: int, length: int, order: str) -> int:
    """Follows records from ``pos`` to the first one at ``until`` or later, or to where whole records end.

    ``data`` holds the file from ``base`` up to 16 bytes beyond ``until``.
    """
    saved_length = struct.Struct(f"{order}I").unpack_from
    while pos < until and pos + 16 <= length:
        after = pos + 16 + saved_length(data, pos - base + 8)[0]
        if after > length:
            break
        pos = after
    return pos


def likely_starts(data: bytes, base: int, until: int, length: int, order: str, most_saved: int,
                  parts_per_second: int) -> dict[int, int]:
    """Places among the first bytes from where plausible records lead on, and where to."""
    raw = np.frombuffer(data, dtype=np.uint8)
    count = max(0, min(len(raw) - 15, until - base, most_saved + 16))
    word = lambda at: sum(raw[at + i: at + i + count].astype(np.int64) << (8 * (i if order == "<" else 3 - i)) for i in range(4))
    fits = (word(8) >= LEAST_FRAME) & (word(8) <= most_saved) & (word(12) >= word(8)) & (word(4) < parts_per_second)
    fields = struct.Struct(f"{order}III").unpack_from
    leads: dict[int, int | None] = {}
    for first in (np.flatnonzero(fits) + base).tolist():
        pos, path = first, []
        while pos not in leads:
            path.append(pos)
            if pos >= until or pos + 16 > length:
                leads[pos] = pos
                break
            part, saved, whole = fields(data, pos - base + 4)
            if not LEAST_FRAME <= saved <= min(most_saved, whole) or part >= parts_per_second:
                leads[pos] = None
            elif pos + 16 + saved > length:
                leads[pos] = pos
            else:
                pos += 16 + saved
                continue
            break
        leads.update(dict.fromkeys(path, leads[pos]))
    window = base + count
    return {p: end for p, end in leads.items() if end is not None and p < window and p < until}


def _facts(head: bytes) -> tuple[str, int, int, int] | None:
    """Byte order, divisor to ms, most bytes saved per record and time units per second."""
    found = _header(head)
    if found is None:
        return None
    saved = int.from_bytes(head[16:20], "little" if found[0] == "<" else "big")
    return (*found, min(saved or MOST_SAVED, MOST_SAVED), found[1] * 1000)


def _guess(range_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, length, number in pdf.itertuples(index=False):
                facts = _facts(_read(path, 0, HEADER_BYTES))
                if facts is None:
                    continue
                base, until = int(number) * range_bytes, min((int(number) + 1) * range_bytes, length)
                if number == 0:
                    data = _read(path, 0, until + 16)
                    leads = {HEADER_BYTES: walk(data, 0, HEADER_BYTES, until, length, facts[0])}
                else:
                    data = _read(path, base, until - base + 16)
                    leads = likely_starts(data, base, until, length, facts[0], *facts[2:])
                yield pd.DataFrame({"path": path, "length": length, "number": number, "first": list(leads) or [-1],
                                    "next": list(leads.values()) or [-1]})
    return run


def _follow(range_bytes: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        """The ranges of a file in which records start: the first record, and the first one after the range."""
        path, length, pos, out = pdf["path"].iloc[0], int(pdf["length"].iloc[0]), HEADER_BYTES, []
        leads = dict(zip(zip(pdf["number"], pdf["first"]), pdf["next"]))
        for number in range(int(pdf["number"].max()) + 1):
            base, until = number * range_bytes, min((number + 1) * range_bytes, length)
            if pos >= until:
                continue
            onward = leads.get((number, pos))
            if onward is None:
                order = _facts(_read(path, 0, HEADER_BYTES))[0]
                onward = walk(_read(path, base, until - base + 16), base, pos, until, length, order)
            if onward > pos:
                out.append((path, number, pos, int(onward)))
            if onward < until:
                break
            pos = int(onward)
        return pd.DataFrame(out, columns=["path", "number", "first", "next"])
    return run


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, _, first, end in pdf.itertuples(index=False):
            head, content, pos = _read(path, 0, HEADER_BYTES), _read(path, first, end - first), 0
            order, divisor = _header(head)
            while True:
                off, incl, after = _records(content, order, pos, CHUNK_RECORDS)
                if not len(off):
                    break
                buf = np.zeros(after - pos + _PAD, dtype=np.uint8)
                buf[:after - pos] = np.frombuffer(content, dtype=np.uint8, count=after - pos, offset=pos)
                packets = _decode_records(0, buf, off - pos, incl, 0, order, divisor)
                places = first + off[packets["frame_index"].to_numpy()]
                yield packets.drop(columns=["capture_id", "frame_index"]).assign(
                    path=path, file=head.hex(), record_offset=places)[LARGE_FIELDS.names]
                pos = after


def read_large_captures(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per IP packet of the capture files under ``path``, each file read by many tasks.

    Columns: path, file (the 24 header bytes in hex), record_offset (where the packet's
    record starts in the file) and those of ``read_captures``.  Files without a valid
    header give no rows, and a partial last record is ignored.  ``path`` must be one that
    pyarrow's file systems can open on every executor.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length").filter(F.col("length") > HEADER_BYTES))
    ranges = files.withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / range_bytes))))
    count = max(1, ranges.count())
    guessed = ranges.repartition(count).mapInPandas(_guess(range_bytes), RANGES + ", first long, next long")
    starts = guessed.groupBy("path").applyInPandas(_follow(range_bytes), STARTS)
    return starts.repartition(count).mapInPandas(_decode, LARGE_FIELDS)
