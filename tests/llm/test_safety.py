"""Faults that only large or hostile input shows: time, memory, repeated secrets, code on other machines."""

from __future__ import annotations

import os
import random
import string
import subprocess
import sys
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from flowsight.llm import collocations, language, near_duplicates, quality, secrets, spelling, steps, text_arrays, warc
from flowsight.llm.tokens import PieceTokenizer
from flowsight.session import saved
from conftest import data_dir

SECRET = "q8Zr7Lw2Xk9Tn4Vb6Hs1" * 2  # made up for the test


def test_code_of_tasks_needs_no_package(tmp_path):
    code = [secrets.find_spans, language.ngram_profile, quality.describe, near_duplicates.shingle_hashes, spelling.single_edits,
            collocations.phrases, warc.read_records, warc.record_bytes]
    (tmp_path / "code").write_bytes(cloudpickle.dumps(code))
    script = (f"import pickle; code = pickle.load(open({str(tmp_path / 'code')!r}, 'rb')); "
              f"print(code[0]('the credential {SECRET[:20]}{SECRET[::-1][:20]} ends')[0][:3])")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-I", "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, check=True)
    assert out.stdout.strip().endswith("(3, 15, 55)")


def test_blank_lines_after_a_key_header_take_no_time():
    # The header is made up for the test and has no key.
    for line in ("   \n", "\t \r\n", "Proc-Type: x   \n", "  \\n  "):
        began = time.monotonic()
        assert secrets.find_spans("-----BEGIN RSA PRIVATE KEY-----" + line * 1000 + "!") == []
        assert time.monotonic() - began < 1


def test_both_copies_of_a_secret_are_found():
    rng = random.Random(4)
    own = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    text = f"the credential {own} and again the credential {own} here"
    assert [text[a:b] for _, a, b, _ in secrets.find_spans(text)] == [own, own]


def test_junk_with_letters_goes_and_labelled_documents_stay(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(5)
    junk = [(-i - 1, " ".join("".join(rng.choices(string.ascii_letters, k=rng.randint(3, 9))) for _ in range(200)), None)
            for i in range(40)]
    ids = {r.doc_id for r in language.in_known_languages(docs.unionByName(spark.createDataFrame(junk, docs.schema)))
           .select("doc_id").collect()}
    labelled = [r.doc_id for r in docs.filter("lang is not null and text rlike '[a-z]'").collect()]
    assert sum(i in ids for i in labelled) >= 0.99 * len(labelled) and sum(i < 0 for i in ids) <= 2


def test_short_texts_are_profiled_in_bounded_slices():
    texts = pa.array(["ab"] * 5000)
    assert max(len(rows) for _, _, rows in text_arrays.slices(texts, most_rows=512)) == 513
    assert sum(len(rows) - 1 for _, _, rows in text_arrays.slices(texts, most_rows=512)) == 5000


@pytest.mark.parametrize("partitions", [2, 40])
def test_a_drawn_sample_does_not_grow_with_tasks(spark, partitions):
    rows = saved(spark.range(0, 20_000, 1, partitions))
    got = [r.id for r in steps.drawn(rows, "id", 500)]
    assert len(set(got)) == 500 and got == [r.id for r in steps.drawn(saved(rows.repartition(3)), "id", 500)]
    assert len(steps.drawn(rows, "id", 30_000)) == 20_000


def test_added_tokens_keep_their_ids():
    tokenizer = PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["plain text", "one<|endoftext|>two", "<|startoftext|>", "", "a <|ENDOFTEXT|> b", "<|endof", "text|> it's 12"]
    raw = [t.encode() for t in texts]
    rows = np.concatenate(([0], np.cumsum([len(r) for r in raw])))
    ids, at = tokenizer.encode(np.frombuffer(b"".join(raw), np.uint8), rows)
    for i, text in enumerate(texts):
        assert ids[at[i]: at[i + 1]].tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert 49407 in ids[at[1]: at[2]]
