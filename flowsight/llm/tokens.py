"""Token ids of whole texts, with each distinct piece of text tokenized once.

The tokenizer never joins characters across white space, and a run of letters, a
digit or a run of punctuation is always a token of its own.  So texts are cut there,
pieces are recognised by their hash, and only new pieces go to the tokenizer.
"""

from __future__ import annotations

import os
import re

import numpy as np

from flowsight.llm.text_arrays import lower_ascii, span_hashes

SPACE, LETTER, DIGIT, PUNCTUATION, OTHER = range(5)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, dtype=np.uint8)
    kinds[:128] = PUNCTUATION
    kinds[:32] = kinds[127] = OTHER
    kinds[[32, *range(9, 14)]] = SPACE
    kinds[48:58] = DIGIT
    kinds[65:91] = kinds[97:123] = LETTER
    return kinds


class PieceTokenizer:
    """Maps texts to ids through a cache of pieces.

    The tokenizer file must lower-case, drop white space and close words with ``</w>``.
    """

    def __init__(self, path: str, most_cached: int = 3_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kinds = _byte_kinds()
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.uint16 if size <= 1 << 16 else np.uint32
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values() if t.content]
        self.added = re.compile(b"|".join(map(re.escape, added)) or b"(?!)", re.IGNORECASE)
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.most_cached = most_cached
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.first, self.count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=self.dtype)

    def _pieces(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of pieces, and whether each is a single run of letters or punctuation."""
        kind = self.kinds[data]
        # Latin letters with accents: two bytes from C3 80 to C5 BF, without the signs C3 97 and C3 B7
        # and the dotted capital I (C4 B0), whose lower case is a letter and a mark.
        lead = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC5))
        pair = data[lead].astype(np.uint16) << 8 | data[lead + 1]
        lead = lead[(pair != 0xC397) & (pair != 0xC3B7) & (pair != 0xC4B0)]
        kind[lead] = kind[lead + 1] = LETTER
        before, after = kind[:-1], kind[1:]
        word_like = lambda k: (k == LETTER) | (k == DIGIT)
        cut = ((before == SPACE) != (after == SPACE)) | (word_like(before) & (after == PUNCTUATION))
        cut |= (before == PUNCTUATION) & word_like(after) & (data[:-1] != 39)  # not after an apostrophe
        cut |= word_like(before) & word_like(after) & ((before == DIGIT) | (after == DIGIT))
        edges = np.zeros(len(data) + 1, dtype=bool)
        edges[1:-1] = cut
        edges[rows] = True
        at = np.flatnonzero(edges)
        starts, ends = at[:-1], at[1:]
        ink = kind[starts] != SPACE
        starts, ends = starts[ink], ends[ink]
        mixed = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum((kind == OTHER) | (data == 39), out=mixed[1:])
        return starts, ends, mixed[starts] == mixed[ends]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               plain: np.ndarray) -> None:
        """Adds the pieces of new ``hashes``, which are in order."""
        raw = data.tobytes()
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        words = [raw[a:b].decode("utf-8") for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        ids, counts = [], []
        n = int(plain.sum())
        for i in range(0, n, 500):  # plain pieces have one closing token each, so many can go at once
            part = words[i: min(i + 500, n)]
            got = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids)
            ends_at = np.flatnonzero(self.closes[got]) + 1
            ids.append(got)
            counts.append(np.diff(ends_at, prepend=0))
        for x in self.tokenizer.encode_batch_fast(words[n:], add_special_tokens=False):
            ids.append(np.array(x.ids, dtype=np.int64))
            counts.append(np.array([len(x.ids)]))
        count, first = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        count[order] = found = np.concatenate(counts)
        first[order] = len(self.ids) + np.cumsum(found) - found
        self.ids = np.concatenate((self.ids, np.concatenate(ids).astype(self.dtype)))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.first, self.count = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.first, first), (self.count, count)))

    def encode(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each row's begin (with a closing entry).

        Texts with one of the tokenizer's added tokens, which are found before anything
        else, go to the tokenizer whole.
        """
        ids, at = self._encode_pieces(data, rows)
        raw = data.tobytes()
        special = {int(np.searchsorted(rows, m.start(), side="right")) - 1 for m in self.added.finditer(raw)}
        if not special:
            return ids, at
        parts = [ids[a:b] for a, b in zip(at[:-1], at[1:])]
        for i in special:
            text = raw[rows[i]: rows[i + 1]].decode("utf-8")
            parts[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))

    def _encode_pieces(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, dtype=self.dtype), np.zeros(len(rows), dtype=np.int64)
        data = lower_ascii(data)
        starts, ends, plain = self._pieces(data, rows)
        if not len(starts):
            return np.zeros(0, dtype=self.dtype), np.zeros(len(rows), dtype=np.int64)
        hashes, one, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.most_cached:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            first = one[new]
            self._learn(data, hashes[new], starts[first], ends[first], plain[first])
            at = np.searchsorted(self.hashes, hashes)
        count, first = self.count[at][which], self.first[at][which]
        upto = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(first - upto[:-1], count) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, rows)]
