"""Web archives, spelling variants and collocations against brute force, on rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flowsight.llm import collocations, spelling, warc

PAGES = "page_id long, url string, html string, payload string"
LONG = "<p>" + "long page " * 20


@pytest.fixture(scope="module")
def pages(spark):
    """Copies, a short copy, NULLs, an empty page, a long one, and addresses that could break a header."""
    rows = [(5, "http://a.example/", LONG), (3, "http://b.example/x y", LONG), (9, None, LONG), (3, "http://b.example/2", LONG),
            (1, "http://c.example/\r\nWARC-Type: x", "short"), (2, "http://d.example/ü", "short"), (4, "", None), (6, "http://e/", ""),
            (7, "http://f/", "ü" * 60), (8, "http://g/", "x\r\n\r\n" * 500_000), (10, "http://h/", "ü" * 60), (None, None, "no id")]
    return spark.createDataFrame([(*r, "other column") for r in rows], PAGES)


def test_archives_give_back_all_pages(spark, pages, tmp_path):
    files = warc.write_archives(pages, f"file://{tmp_path}/archives", archive_bytes=2000)
    got = warc.read_archives(spark, files).collect()
    assert all(r.problem is None for r in got) and sum(f.records for f in files.collect()) == len(got)
    texts, first = defaultdict(list), {}
    for p in pages.collect():
        data = (p.html or "").encode()
        texts[f"urn:x-page:{'none' if p.page_id is None else p.page_id}"].append(data)
        if len(data) >= 100:
            first[data] = min(first.get(data, 99), p.page_id)
    expected = Counter()
    for name, all_data in texts.items():
        for data in all_data:
            holder = f"urn:x-page:{first[data]}" if data in first else name
            expected[name, "response" if holder == name else "revisit", None if holder == name else holder, len(data),
                     hashlib.sha256(data).hexdigest(), data if holder == name else None] += 1
    assert Counter((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)
                    if r.payload is not None else None) for r in got) == expected


def test_empty_table_makes_no_archive(spark, pages, tmp_path):
    files = warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, files).collect() == []


def members(*payloads: bytes) -> list[bytes]:
    return [warc.record_bytes(i, "http://x/", p, warc.digest(p), None, "2026-01-01T00:00:00Z")
            for i, p in enumerate(payloads)]


def test_damage_costs_one_record():
    good = members(b"first", random.Random(1).randbytes(5000), b"last")
    broken = good[1][:2000] + b"\0\0\0\0" + good[1][2004:]
    wrong = gzip.compress(gzip.decompress(good[1])[:-10] + b"0123456789")
    for middle in (broken, wrong, b"no archive at all", gzip.compress(b"WARC/1.1\r\nWARC-Type: x\r\n\r\n")):
        found = list(warc.read_records(io.BytesIO(good[0] + middle + good[2])))
        assert [found[0].payload, found[-1].payload] == [b"first", b"last"] and any(r.problem for r in found[1:-1])
    cut = list(warc.read_records(io.BytesIO(b"".join(good)[:-20])))
    assert [r.problem is None for r in cut] == [True, True, False]


def test_changed_payload_is_noticed():
    text = gzip.decompress(members(b"the payload")[0]).replace(b"the payload", b"THE payload")
    assert "digest" in next(warc.read_records(io.BytesIO(gzip.compress(text)))).problem


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [2048, 3])
def test_variants_match_all_pairs(spark, block):
    rng = random.Random(3)
    base = ["banana", "garden", "größer", "aaaaa", "aaaaaa", "x" * 300, "漢字漢字漢字"]
    words = []
    for w in base:
        words += [w] * rng.choice([20, 40, 80])
        for _ in range(12):
            i, c = rng.randrange(len(w)), rng.choice("abnü")
            v = rng.choice([w[:i] + w[i + 1:], w[:i] + c + w[i:], w[:i] + c + w[i + 1:]])
            words += [v] * rng.choice([1, 3, 5, 9])
    words += ["kitten"] * 40 + ["kittens"] * 12 + ["kittenss"] * 4 + [None, "", "tiny"] * 5
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 5 and c >= 3}
    form = {}
    for w in n:
        best = min(((-n[v], v) for v in n if near(w, v)), default=None)
        form[w] = best[1] if best and -best[0] >= 2 * n[w] else None
    expected = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        expected.add((w, form[w], root, n[w], sum(near(w, v) for v in n), n.get(form[w])))
    got = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), block_rows=block)
    assert {tuple(r) for r in got.collect()} == expected and any(f and form[f] for f in form.values())


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ, naïve-word3x"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.words_of(docs).collect()) == sorted(["Été", "ÉtÉ", "naïve", "word", "x"])


def strongest(rows: list, most_words: int, least: int, best: int) -> set:
    f, total = Counter(), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, most_words + 1):
                f.update((lang or "und", *words[i:i + k]) for i in range(len(words) - k + 1))
    out = defaultdict(list)
    for (lang, *p), a in f.items():
        if len(p) < 2 or a < least:
            continue
        cuts = [(1000000 * a * a // (f[lang, *p[:k]] * f[lang, *p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        longer = [c for (x, *q), c in f.items() if x == lang and len(q) > len(p) and c >= least
                  and any(q[i:i + len(p)] == p for i in range(len(q)))]
        if not any(100 * c >= 50 * a for c in longer):
            out[lang].append((-score, -a, " ".join(p).encode(), f[lang, *p[:k]], f[lang, *p[k:]]))
    return {(lang, i, p.decode(), -a, l, r, total[lang], -s) for lang, found in out.items()
            for i, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)}


@pytest.mark.parametrize("most_words, shards, map_bits", [(3, 2, 1 << 26), (4, 3, 1 << 15), (2, 1, 1 << 16)])
def test_collocations_match_a_full_count(spark, most_words, shards, map_bits):
    rng = random.Random(7)
    vocabulary = ["New", "york", "times", "the", "a", "größe", "漢字", "rare1", "rare2", "of"]
    rows = []
    for i in range(150):
        words = rng.choices(vocabulary, weights=[9, 9, 5, 20, 9, 3, 3, 1, 1, 9], k=rng.choice([0, 1, 5, 40]))
        text = "".join(w + rng.choice([" "] * 8 + ["\t ", ", ", ".", "\n"]) for w in words)
        # Phrases that only occur in the last rows join the count late.
        rows.append((text + (" late phrase here" if i > 120 else ""), rng.choice(["en", None, "de"])))
    rows += [(None, "en"), ("", "xx"), ("alone " * 12, "yy"), ("a a a a a a a a a a a a a", "zz")]
    docs = spark.createDataFrame([(t, lang, "own") for t, lang in rows], "text string, lang string, phrase string")
    got = collocations.collocations(docs.repartition(5), most_words, 10, best=25, shards=shards, map_bits=map_bits)
    assert {tuple(r) for r in got.collect()} == strongest(rows, most_words, 10, 25)


def test_no_texts_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_phrases_are_added_up_before_they_leave_a_task():
    texts = ["one two one two", "one two", "two"]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array([t]), "lang": pa.array(["en"])}) for t in texts]
    everything = np.full(1 << 12, 255, np.uint8)
    scanned = [row["n"] for b in collocations._scan(iter(batches), [None, None, everything], 1, 3) for row in b.to_pylist()]
    assert sorted(scanned) == [1, 1, 1, 3, 3, 4]
    named = [row for b in collocations._name(iter(batches), (everything, everything), 3) for row in b.to_pylist()]
    assert {(r["phrase"], r["n"]) for r in named} == {
        ("", 7), ("one", 3), ("two", 4), ("one two", 3), ("two one", 1), ("one two one", 1), ("two one two", 1)}
    assert len(named) == 7
