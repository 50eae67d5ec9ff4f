"""Anonymous capture files: same traffic, other hosts, no contents."""

from __future__ import annotations

import ipaddress
import os
import struct
import tempfile

import numpy as np
from flowsight.sources.anonymize import anonymous_capture, pseudonyms

# Keys and frames are made up for the test.
KEY, OTHER = b"first key", b"second key"
HEADER = struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 96, 1)
HARDWARE = b"\x02\x11\x22\x33\x44\x55" * 2


def _file(*frames: bytes) -> bytes:
    return HEADER + b"".join(struct.pack("<IIII", 7, 8, len(f), 1500) + f for f in frames)


def _frames(content: bytes) -> list[bytes]:
    out, pos = [], 24
    while pos < len(content):
        size = struct.unpack_from("<I", content, pos + 8)[0]
        out.append(content[pos + 16:pos + 16 + size])
        pos += 16 + size
    return out


def _alias(address: str, key: bytes = KEY) -> bytes:
    return pseudonyms(np.frombuffer(ipaddress.ip_address(address).packed, np.uint8)[None], key)[0].tobytes()


def _ipv4(protocol: int, rest: bytes, options: bytes = b"", fragment: int = 0) -> bytes:
    return (HARDWARE + b"\x08\x00" + bytes([0x45 + len(options) // 4, 0, 5, 220, 1, 2]) + struct.pack(">H", fragment)
            + bytes([64, protocol, 9, 9, 10, 0, 0, 1, 10, 0, 0, 2]) + options + rest)


def _checksum(header: bytes) -> int:
    total = sum(struct.unpack(f">{len(header) // 2}H", header))
    return (total & 0xFFFF) + (total >> 16)


def test_pseudonyms_share_as_many_leading_bits_as_their_addresses():
    random = np.random.default_rng(5)
    for width in (4, 16):
        given = random.integers(0, 256, (80, width), dtype=np.uint8)
        given[20:] = given[:20].repeat(3, axis=0)
        for row in range(20, 80):  # neighbours that leave their network at some bit
            given[row, row % width] ^= 1 << (row % 8)
        found = pseudonyms(given, KEY)
        number = lambda row: int.from_bytes(row.tobytes(), "big")
        for a, x in zip(given, found):
            for b, y in zip(given, found):
                assert (number(a) ^ number(b)).bit_length() == (number(x) ^ number(y)).bit_length()
        assert (found != pseudonyms(given, OTHER)).any(axis=1).mean() > 0.9


def test_only_known_header_fields_remain():
    tcp = bytes(range(1, 13)) + b"\x60\x12\x01\x02\xaa\xbb\x03\x04" + b"\x02\x04\x05\xb4"
    redirect = b"\x05\x01\xaa\xbb" + bytes([10, 0, 0, 1])
    arp = bytes([0, 1, 8, 0, 6, 4, 0, 1]) + b"\x0a" * 6 + bytes([10, 0, 0, 1]) + b"\x0b" * 6 + bytes([10, 0, 0, 2])
    frames = _frames(anonymous_capture(_file(
        _ipv4(6, tcp + b"secret"), _ipv4(1, redirect + b"secret"), _ipv4(17, b"secret", fragment=99),
        _ipv4(17, b"\0\x35\0\x36\0\x09\xaa\xbbx", options=b"\x07\x04\x0a\0"), HARDWARE + b"\x81\0\0\x07\x08\x06" + arp + b"pad",
        HARDWARE + b"\x88\xccsecret", _ipv4(6, tcp)[:30], b"abc", b""), KEY))
    one, two = _alias("10.0.0.1"), _alias("10.0.0.2")
    for ip in (f[14:34] for f in frames[:4]):
        assert ip[12:] == one + two and ip[8] == 64 and _checksum(ip) == 0xFFFF
    assert frames[0][34:] == tcp[:16] + b"\0\0" + tcp[18:] + bytes(6)
    assert frames[1][34:] == b"\x05\x01\0\0" + one + bytes(6)
    assert frames[2][34:] == bytes(6)
    assert frames[3][34:] == bytes(4) + b"\0\x35\0\x36\0\x09\0\0\0"
    assert frames[4] == bytes(12) + b"\x81\0\0\x07\x08\x06" + arp[:8] + bytes(6) + one + bytes(6) + two + bytes(3)
    assert frames[5] == bytes(12) + b"\x88\xcc" + bytes(6)
    assert frames[6] == bytes(12) + b"\x08\x00" + bytes(16)
    assert frames[7:] == [bytes(3), b""]


def test_files_that_are_cut_or_no_captures():
    whole = _file(_ipv4(17, bytes(8)), _ipv4(17, bytes(8)))
    assert len(anonymous_capture(whole[:-1], KEY)) == len(_file(_ipv4(17, bytes(8))))
    assert anonymous_capture(whole, KEY, chunk_records=1) == anonymous_capture(whole, KEY)
    assert anonymous_capture(HEADER, KEY) == HEADER
    assert anonymous_capture(b"no capture", KEY) is None and anonymous_capture(None, KEY) is None
