"""Finds secrets in whole texts: known forms, and strings that their surroundings do not explain.

Known forms are assignments to a secret's usual names, access key ids and long hex
strings.  Beyond them, long strings near words such as ``auth`` or ``credential`` and
the bodies of private key blocks are candidates.  A compressor that has already seen
the text around a candidate and a dictionary of common identifiers needs few bytes
for an ordinary name or path, but for a secret nearly as many as for a random string
of the same length and kinds of characters.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# No text without one of these words, in lower case, can match ASSIGN or SENSITIVE.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
SENSITIVE_WORDS = ("auth", "bearer", "credential", "private", "signature", "passphrase", "pwd", "key", "secret", "token",
                   "password")
# Tables for bytes.translate, which turn the characters of a long string into x and all others into blanks.
HEX_BYTES, LONG_BYTES = (bytes(120 if chr(b) in kept else 32 for b in range(256)) for kept in (
    "0123456789abcdef", string.ascii_letters + string.digits + "+/_=-"))
# A line's end, also one that is escaped in a quoted string, and the blanks around it.
END = r"(?:\r?\n|(?:\\r)?\\n)"
BREAK = rf"[\x20\t]*{END}[\x20\t]*"
# After a sensitive word, but not over the dashes of a key block; and after the head of a private key block.
SENSITIVE = re.compile(
    r"(?:(?:auth|bearer|credential|private|signature|passphrase|pwd|key|secret|token|password)(?:(?!-----).){0,24}?"
    r"(?<![A-Za-z0-9+/_=-])|-----BEGIN\x20[A-Z0-9\x20]*PRIVATE\x20KEY[A-Z\x20]*-----"
    # Every blank can be read in one way only; otherwise many blank lines would take forever.
    rf"[\x20\t]*(?:{END}[\x20\t]*[A-Z-]+:[^\r\n\\]*)*(?:{END}[\x20\t]*)+)([A-Za-z0-9+/_=-]{{20,}})",
    re.IGNORECASE | re.ASCII | re.DOTALL)
NEXT_LINE = re.compile(rf"{BREAK}([A-Za-z0-9+/_=-]+)(?=[\x20\t\"']*(?:\r?\n|\\|\Z))")
BLOCK_END = re.compile(rf"{BREAK}-----END")
ALPHABETS = ("0123456789", "abcdef", "ABCDEF", "ghijklmnopqrstuvwxyz", "GHIJKLMNOPQRSTUVWXYZ", "+/_=-")
# Common identifiers and words of code and configuration that a compressor should know.
IDENTIFIERS = (b"function return const string public static private import from class self this null true false "
               b"value default config settings environment version content-type application/json authorization "
               b"bearer access_token refresh_token client_id client_secret api_key public_key private_key signature "
               b"username password localhost example.com https://www. http:// /usr/local/bin /home/user/ "
               b"abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 ")
AROUND = 400
# Share of a random string's novelty from which a string passes as random; long names of words stay below.
LIKE_RANDOM = 0.95


def _added_bytes(data: bytes, known: bytes) -> int:
    """Compressed bytes that ``data`` takes if the compressor has seen ``known``."""
    compressor = zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        write_content_size=False, write_checksum=False, write_dict_id=False)
    return len(compressor.compress(data)) - len(compressor.compress(b""))


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that text[start:end] adds after its surroundings, per byte.

    Copies of the string in its surroundings don't count as known.
    """
    own, size = text[start:end], end - start
    around = (text[max(0, start - AROUND - size): start].replace(own, " " * size)[-AROUND:]
              + text[end: end + AROUND + size].replace(own, " " * size)[:AROUND])
    candidate = own.encode("utf-8", "replace")
    return _added_bytes(candidate, IDENTIFIERS + around.encode("utf-8", "replace")) / len(candidate)


# What random strings add by alphabet and length, once measured.
_MEASURED: dict[tuple[str, int], float] = {}


def random_novelty(candidate: str, most_length: int = 4096) -> float:
    """What a random string of the same length and kinds of characters adds, per byte.

    Long ones add less than a byte per byte: base64 carries 6 bits a character, hex 4.
    Beyond ``most_length`` the share no longer changes.
    """
    used, length = set(candidate), min(len(candidate), most_length)
    alphabet = "".join(a for a in ALPHABETS if not used.isdisjoint(a))
    if (alphabet, length) not in _MEASURED:
        drawn = "".join(random.Random(length).choices(alphabet, k=length)).encode()
        _MEASURED[alphabet, length] = _added_bytes(drawn, IDENTIFIERS) / length
    return _MEASURED[alphabet, length]


def _last_line_end(text: str, start: int, end: int) -> int:
    """Where a string ends that goes on over lines of the same width, of which the last may be shorter."""
    width, lines = end - start, 1
    while (line := NEXT_LINE.match(text, end)) and len(line[1]) == width:
        end, lines = line.end(), lines + 1
    if line and len(line[1]) < width and (lines > 1 or BLOCK_END.match(text, line.end())):
        end = line.end()
    return end


def find_spans(text: str | None, least_novelty: float = 0.85) -> list[tuple[int, int, int, float]]:
    """(kind, start, end, novelty) of every secret, by start and then by kind."""
    text = text or ""
    # Most texts have no sensitive word or no long string, and a plain search is much quicker than a pattern.
    lower, raw = text.lower(), text.encode("utf-8", "replace")
    found = []
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if b"x" * 24 in raw.translate(HEX_BYTES):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans = [(kind, a, b, novelty(text, a, b)) for a, kind, b in found]
    if b"x" * 20 not in raw.translate(LONG_BYTES) or not any(word in lower for word in SENSITIVE_WORDS):
        return sorted(spans, key=lambda s: (s[1], s[0]))
    for m in SENSITIVE.finditer(text):
        a, b = m.start(1), _last_line_end(text, *m.span(1))
        word = text[a:b]
        if any(x <= a and b <= y for x, _, y in found) or not re.search("[0-9]", word) or not re.search("[A-Za-z]", word):
            continue
        new = novelty(text, a, b)
        if new >= min(least_novelty, LIKE_RANDOM * random_novelty(word)):
            spans.append((3, a, b, new))
    return sorted(spans, key=lambda s: (s[1], s[0]))


def scan_secrets(documents: DataFrame, least_novelty: float = 0.85) -> DataFrame:
    """The secrets of every document.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: doc_id and spans, an array of (kind, start, end, novelty) by start, in
    code points with the end exclusive.  Known forms are always reported; other
    strings from ``least_novelty`` on, a compressed byte per byte being 1, or if they
    are as novel as random strings of their kind.  NULL and empty texts have no spans.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("novelty", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b, "novelty": n}
                      for k, a, b, n in find_spans(text.as_py(), least_novelty)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, type=kind)],
                                             names=["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                            ).mapInArrow(run, "doc_id long, spans array<struct<kind string, start long, end long, novelty double>>")


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same documents and columns, with every secret in ``text`` replaced by ``mark``."""
    @F.udf("string", useArrow=True)
    def cleaned(text: str | None) -> str | None:
        out, done = [], 0
        for _, a, b, _ in find_spans(text):
            if b > done:
                out += [text[done:a], mark] if a >= done else []
                done = b
        return "".join(out) + text[done:] if out else text

    return documents.withColumn("text", cleaned(F.col("text").cast("string")))
