"""Frames to classic pcap capture files, written by many tasks in time order."""

from __future__ import annotations

import struct
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Little-endian, nanoseconds, version 2.4, frames of any length, Ethernet.
FILE_HEADER = struct.pack("<IHHiIII", 0xA1B23C4D, 2, 4, 0, 0, 1 << 18, 1)


def _records(frames: pd.DataFrame) -> bytes:
    parts = []
    for time_ns, length, frame in zip(frames["time_ns"], frames["original_length"], frames["frame"]):
        seconds, rest = divmod(int(time_ns), 1_000_000_000)
        parts += [struct.pack("<IIII", seconds, rest, len(frame), int(length)), frame]
    return b"".join(parts)


def write_captures(frames: DataFrame, path: str, folder: str, ties: list[str]) -> DataFrame:
    """Writes capture files and returns a row for each when it is computed: ``folder``, ``file`` and ``packets``.

    ``frames`` has time_ns, original_length and frame.  The column ``folder`` names the
    subfolder of ``path`` that a frame goes to.  There, frames are in order of time, then of
    the columns ``ties``, from file to file as their names are sorted and within each file.

    A file gets its name once it is complete, so a repeated task replaces what the first one
    wrote.  ``path`` must be one that pyarrow's file systems can write to from every executor.
    """
    order = [folder, "time_ns", *ties]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(path)
        number, stream, current = TaskContext.get().partitionId(), None, None
        unfinished, packets = "", 0

        def finish() -> pd.DataFrame:
            stream.close()
            name = f"{root}/{current}/{number:06d}.pcap"
            system.move(unfinished, name)
            return pd.DataFrame({"folder": [current], "file": [name], "packets": [packets]})

        for batch in batches:
            for value, part in batch.groupby(folder, sort=True):
                if value != current:
                    if stream:
                        yield finish()
                    current, packets = value, 0
                    system.create_dir(f"{root}/{current}", recursive=True)
                    unfinished = f"{root}/{current}/{number:06d}-{uuid.uuid4().hex}.unfinished"
                    stream = system.open_output_stream(unfinished)
                    stream.write(FILE_HEADER)
                stream.write(_records(part))
                packets += len(part)
        if stream:
            yield finish()

    rows = frames.select(*order, "original_length", "frame").repartitionByRange(*order).sortWithinPartitions(*order)
    return rows.mapInPandas(write, "folder string, file string, packets long")
