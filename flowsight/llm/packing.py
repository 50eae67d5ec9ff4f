"""Packs documents into token sequences along a space-filling curve.

Each text becomes a vector of hashed four-byte strings, projected to a few
dimensions.  The Hilbert curve runs through that space so that near vectors mostly
have near keys.  Documents are sorted by key over all tasks, and neighbours on the
curve are laid end to end and cut into sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.text_arrays import slices
from flowsight.llm.tokens import PieceTokenizer

DIMENSIONS, BITS = 4, 8


def project(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Coordinates (0 to 255) of every row: mean random signs of its four-byte strings."""
    n = len(rows) - 1
    out = np.full((n, DIMENSIONS), 128, dtype=np.int64)
    if len(data) < 4:
        return out
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    grams *= np.uint32(0x9E3779B1)
    count = np.minimum(rows[1:], len(grams)) - np.minimum(rows[:-1], len(grams))
    filled = np.flatnonzero(count)
    for k in range(DIMENSIONS):
        sums = np.add.reduceat((grams >> np.uint32(31 - k)) & np.uint32(1), rows[filled], dtype=np.int64)
        mean = 2 * sums / count[filled] - 1
        out[filled, k] = ((np.clip(4 * mean, -1, 1) + 1) * 127.5).astype(np.int64)
    return out


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of points with whole coordinates below 2^bits."""
    x = points.T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns of the curve, from large cells to small ones
        for i in range(n):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(turned, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def _with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [hilbert_key(project(data, rows)) for _, data, rows in slices(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.concatenate(keys) if keys else [], type=pa.int64())],
            names=[*batch.schema.names, "curve"])


class _Stream:
    """Lays documents end to end and cuts the stream into sequences."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.tokens = np.zeros(0, dtype=np.uint32)
        self.pieces = pa.table({"doc_id": pa.array([], pa.int64()), "start": pa.array([], pa.int64()),
                                "doc_tokens": pa.array([], pa.int64())})
        self.at = np.zeros(0, dtype=np.int64)  # where in tokens each piece begins

    def add(self, ids: pa.Array, tokens: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        """Takes whole documents; returns the pieces of the sequences that are full now."""
        new = pa.table({"doc_id": ids, "start": np.zeros(len(ids), np.int64), "doc_tokens": np.diff(at)})
        self.at = np.concatenate((self.at, at[:-1] + len(self.tokens)))
        self.tokens = np.concatenate((self.tokens, tokens))
        self.pieces = pa.concat_tables([self.pieces, new]).combine_chunks()
        return self._cut(np.arange(0, len(self.tokens) + 1, self.length))

    def close(self) -> pa.RecordBatch:
        """Cuts the rest into sequences whose lengths are powers of two, which need no padding."""
        left = len(self.tokens)
        parts = [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]
        return self._cut(np.concatenate(([0], np.cumsum(parts, dtype=np.int64))))

    def _cut(self, sequences: np.ndarray) -> pa.RecordBatch:
        end = int(sequences[-1])
        cuts = np.unique(np.concatenate((self.at[self.at < end], sequences)))
        starts, ends = cuts[:-1], cuts[1:]
        piece = np.searchsorted(self.at, starts, side="right") - 1
        sequence = np.searchsorted(sequences, starts, side="right") - 1
        before = np.asarray(self.pieces["start"])
        raw = memoryview(self.tokens.astype("<u4").tobytes())
        out = pa.RecordBatch.from_arrays([
            self.pieces["doc_id"].combine_chunks().take(pa.array(piece)),
            pa.array(before[piece] + starts - self.at[piece]),
            pa.array(ends - starts),
            pa.array([zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64()),
            self.pieces["doc_tokens"].combine_chunks().take(pa.array(piece)),
            pa.array(self.sequence + sequence), pa.array(starts - sequences[sequence]),
        ], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(sequences) - 1
        # What is left: the rest of a cut document, then whole ones.
        first = int(np.searchsorted(self.at, end, side="right")) - 1 if end < len(self.tokens) else len(self.at)
        start = before[first:].copy()
        at = self.at[first:] - end
        if len(at):
            start[0] -= min(at[0], 0)
            at[0] = max(at[0], 0)
        self.pieces = self.pieces.slice(first).set_column(1, "start", pa.array(start)).combine_chunks()
        self.at, self.tokens = at, self.tokens[end:]
        return out


def pack(documents: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Packs all documents into sequences of at most ``length`` tokens without padding.

    ``tokenizer`` is a tokenizer file for ``PieceTokenizer``; a relative name is looked up
    in the folder that TOKENIZER_DIR names on each machine.  Needs ``doc_id`` and
    ``text``; other columns are ignored.  A document is the ids of its text (none for
    NULL) and ``end_id``.  Returns one row per piece of a document: doc_id, start (its
    document's ids before it), length, ids_crc32 (of its ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id and offset (its place in the sequence).  Sequences are
    full, except that each task ends with some whose lengths are powers of two.
    Repeated rows are packed as often as they occur.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceTokenizer(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        stream = _Stream(length, TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids = batch.column("doc_id")
            for first, data, rows in slices(batch.column("text")):
                tokens, at = encoder.encode(data, rows)
                n = len(rows) - 1
                full = np.insert(tokens.astype(np.uint32), at[1:], end_id)
                yield stream.add(ids.slice(first, n), full, at + np.arange(n + 1))
        yield stream.close()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = texts.mapInArrow(_with_key, "doc_id long, text string, curve long").withColumn(
        "tie", F.xxhash64("doc_id"))
    return (keyed.repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie", "doc_id")
            .select("doc_id", "text")
            .mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                             "sequence_id long, offset long"))
