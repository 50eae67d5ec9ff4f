"""The operators as applied to a data folder with odd rows: their columns, whole results and digests."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from flowsight.llm import queries

from conftest import data_dir

ODD = data_dir("odd")
COLUMNS = {
    queries.find_secrets: ("documents", "doc_id n_assign n_access n_hex base_sha256 spans"),
    queries.mix_to_weights: ("documents", "doc_id size source_size target taken"),
    queries.shard_documents: ("documents", "doc_id size text_crc32 law shard slot grown_shard"),
    queries.identify_document_languages: ("documents", "doc_id held_out lang_pred score ambiguous"),
    queries.link_near_vectors: ("embeddings", "vec_id n_links component_id kept"),
    queries.score_document_quality: ("documents", "doc_id held_out score predicted"),
    queries.group_near_duplicates: ("documents", "doc_id n_shingles component_id kept"),
    queries.filter_urls: ("pages", "page_id host path rule verdict"),
    queries.archive_pages: ("pages", "page_id payload_bytes payload_digest record_type refers_to problem"),
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_every_row_has_a_result(spark, query):
    table, columns = COLUMNS[query]
    got = query(spark, ODD)
    own = columns.split()[0]
    rows = spark.read.parquet(f"{ODD}/{table}.parquet").select(own).collect()
    assert got.columns == columns.split() and Counter(r[0] for r in got.select(own).collect()) == Counter(r[0] for r in rows)


def test_known_secrets_match_a_plain_scan(spark):
    kinds = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             ("access", r"()(AKIA[A-Z0-9]+)", 20), ("hex", r"()([0-9a-f]+)", 24)]
    texts = Counter()
    for r in spark.read.parquet(f"{ODD}/documents.parquet").select("doc_id", "text").collect():
        spans = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, least) in enumerate(kinds)
                       for m in re.finditer(pattern, r.text or "", re.ASCII) if len(m[2]) >= least)
        n = Counter(s[1] for s in spans)
        texts[r.doc_id, n[0], n[1], n[2], hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:5] for r in queries.find_secrets(spark, ODD).collect()) == texts


def test_packed_pieces_cover_every_document(spark):
    pieces = {}
    for r in queries.pack_documents(spark, ODD).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    texts = spark.read.parquet(f"{ODD}/documents.parquet").select("doc_id").collect()
    assert set(pieces) == {r.doc_id for r in texts}
    copies = Counter(r.doc_id for r in texts)
    for doc, parts in pieces.items():
        if copies[doc] == 1:
            at = 0
            for start, length, tokens in sorted(parts):
                assert start == at
                at += length
            assert at == tokens


def test_held_out_rows_follow_the_checksum(spark):
    for r in queries.score_document_quality(spark, ODD).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert r.predicted == (r.score >= 0.3)
