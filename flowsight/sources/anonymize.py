"""Capture files without hosts and contents, still good for flow analysis.

An address becomes a pseudonym that keeps its place in the network: two
pseudonyms share exactly as many leading bits as their addresses.  Whether a
bit is turned depends on the bits before it and on a secret key.  One keyed
hash per leading part of whole bytes decides for all 255 beginnings that the
next byte can have.

From every frame, only the bytes of known header fields are copied.  All else
stays 0, so nothing passes that this module does not know.
"""

from __future__ import annotations

import hashlib
import posixpath
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from flowsight.sources.captures import _ETH_IPV4, _ETH_IPV6, _ETH_VLAN, _PAD, CHUNK_RECORDS, _header, _records, _u16

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ETH_ARP, _ETH_RARP = 0x0806, 0x8035
_TCP, _UDP, _ICMP, _ICMP6 = 6, 17, 1, 58
_REDIRECT = 5  # the ICMP message whose header names a gateway


def pseudonyms(addresses: np.ndarray, secret: bytes) -> np.ndarray:
    """The pseudonym of every row of bytes, of which there are 4 (IPv4) or 16 (IPv6)."""
    distinct, which = np.unique(addresses, axis=0, return_inverse=True)
    key = hashlib.blake2b(secret).digest()
    out = distinct.copy()
    depth = np.arange(8)
    for k in range(distinct.shape[1]):
        start = distinct[:, :k]
        begins = np.r_[True, (start[1:] != start[:-1]).any(axis=1)][:len(distinct)]
        hashes = b"".join(hashlib.blake2b(bytes([distinct.shape[1]]) + s.tobytes(), key=key, digest_size=32).digest()
                          for s in start[begins])
        turns = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 32), axis=1)
        # The bits of the byte before each bit, led by a 1 that tells their number.
        before = (1 << depth) | (distinct[:, k, None].astype(np.int64) >> (8 - depth))
        out[:, k] ^= np.packbits(turns[np.cumsum(begins)[:, None] - 1, before], axis=1)[:, 0]
    return out[which.ravel()]


def _anonymous_records(buf: np.ndarray, off: np.ndarray, incl: np.ndarray, secret: bytes) -> np.ndarray:
    """The records at ``off`` with pseudonyms and known header fields only."""
    frame, end = off + 16, off + 16 + incl
    pieces = [(off, frame)]

    def keep(rows: np.ndarray, start: np.ndarray, first: int, last: int | np.ndarray) -> None:
        stop = np.minimum(start + last, end[rows])
        pieces.append((np.minimum(start + first, stop), stop))

    every = np.arange(len(off))
    ether = _u16(buf, frame + 12)
    tagged = (ether == _ETH_VLAN) & (incl >= 18)
    link = np.where(tagged, 18, 14)
    ether = np.where(tagged, _u16(buf, frame + 16), ether)
    keep(every, frame, 12, link)

    def whole(kind: np.ndarray, length: int) -> np.ndarray:
        return np.flatnonzero(kind & (link + length <= incl))

    l3 = frame + link
    v4, v6 = whole(ether == _ETH_IPV4, 20), whole(ether == _ETH_IPV6, 40)
    arp = whole((ether == _ETH_ARP) | (ether == _ETH_RARP), 28)
    arp = arp[(_u16(buf, l3[arp] + 2) == _ETH_IPV4) & (_u16(buf, l3[arp] + 4) == 0x0604)]
    keep(v4, l3[v4], 0, 10)
    keep(v6, l3[v6], 0, 8)
    keep(arp, l3[arp], 0, 8)
    hidden = {4: [l3[v4] + 12, l3[v4] + 16, l3[arp] + 14, l3[arp] + 24], 16: [l3[v6] + 8, l3[v6] + 24]}

    # Later fragments begin with contents instead of a header.
    size = (buf[l3[v4]] & 15).astype(np.int64) * 4
    headed = (size >= 20) & (_u16(buf, l3[v4] + 6) & 0x1FFF == 0)
    rows = np.r_[v4[headed], v6]
    l4 = np.r_[l3[v4[headed]] + size[headed], l3[v6] + 40]
    protocol = np.r_[buf[l3[v4[headed]] + 9], buf[l3[v6] + 6]]
    inside = l4 < end[rows]
    rows, l4, protocol = rows[inside], l4[inside], protocol[inside]
    tcp, udp = protocol == _TCP, protocol == _UDP
    icmp = (protocol == _ICMP) | (protocol == _ICMP6)
    redirect = (protocol == _ICMP) & (buf[l4] == _REDIRECT)
    keep(rows[tcp], l4[tcp], 0, 16)
    at = l4[tcp]
    length = np.where(at + 12 < end[rows[tcp]], np.maximum(buf[at + 12] >> 4, 5), 5).astype(np.int64) * 4
    keep(rows[tcp], at, 18, length)
    keep(rows[udp], l4[udp], 0, 6)
    keep(rows[icmp], l4[icmp], 0, 2)
    keep(rows[icmp & ~redirect], l4[icmp & ~redirect], 4, 8)
    hidden[4].append(l4[redirect & (l4 + 8 <= end[rows])] + 4)

    change = np.zeros(len(buf) + 1, dtype=np.int8)
    for start, stop in pieces:
        some = start < stop
        np.add.at(change, start[some], 1)
        np.add.at(change, stop[some], -1)
    out = np.where(np.cumsum(change[:-1], dtype=np.int8) > 0, buf, 0).astype(np.uint8)
    for width, places in hidden.items():
        at = np.concatenate(places)[:, None] + np.arange(width)
        if len(at):
            out[at] = pseudonyms(buf[at], secret)

    # Options are 0, so they add nothing to the checksum.
    total = sum(_u16(out, l3[v4] + i) for i in range(0, 20, 2))
    for _ in range(2):
        total = (total & 0xFFFF) + (total >> 16)
    total = ~total & 0xFFFF
    out[l3[v4] + 10], out[l3[v4] + 11] = total >> 8, total & 0xFF
    return out


def anonymous_capture(content: bytes | None, secret: bytes, chunk_records: int = CHUNK_RECORDS) -> bytes | None:
    """The whole records of a capture file without hosts and contents; None if its header is invalid."""
    head = _header(content or b"")
    if head is None:
        return None
    parts, pos = [content[:24]], 24
    while True:
        off, incl, end = _records(content, head[0], pos, chunk_records)
        if not len(off):
            return b"".join(parts)
        buf = np.zeros(end - pos + _PAD, dtype=np.uint8)
        buf[:end - pos] = np.frombuffer(content, dtype=np.uint8, count=end - pos, offset=pos)
        parts.append(_anonymous_records(buf, off - pos, incl, secret)[:end - pos].tobytes())
        pos = end


def anonymize_captures(captures: DataFrame, secret: bytes) -> DataFrame:
    """``capture_id``, ``file_name`` and the new ``content`` of every capture file.

    Files keep their header and their whole records, with times and lengths.  Content is
    NULL where the file header is invalid.  Ports, flags, TTL, lengths and VLAN tags stay.
    IP addresses, also those in ARP, become pseudonyms that are the same in all files with
    the same ``secret``.  Hardware addresses, IPv4 options, everything behind the TCP, UDP or ICMP
    header and everything of unknown kind become 0.  IPv4 header checksums are right, other
    checksums are 0.  TCP options stay as they are.  The secret is not written anywhere.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(len(batch)):
                file = batch.iloc[i:i + 1]
                yield file.assign(content=[anonymous_capture(file["content"].iloc[0], secret)])

    return captures.select("capture_id", "file_name", "content").mapInPandas(
        rewrite, "capture_id long, file_name string, content binary")


def write_capture_files(captures: DataFrame, path: str) -> DataFrame:
    """Writes every file that has content under its name below ``path``; returns the names when it is computed.

    Names cannot lead out of ``path``, which must be one that pyarrow's file systems can write
    to from every executor.  A file gets its name once it is complete.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                target = root + posixpath.normpath("/" + name.partition(":")[2] if ":/" in name else "/" + name)
                system.create_dir(posixpath.dirname(target), recursive=True)
                unfinished = f"{target}.{uuid.uuid4().hex}.unfinished"
                with system.open_output_stream(unfinished) as stream:
                    stream.write(content)
                system.move(unfinished, target)
            yield batch[["file_name"]]

    return captures.where("content is not null").select("file_name", "content").mapInPandas(write, "file_name string")
