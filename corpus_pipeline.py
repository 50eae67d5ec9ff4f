"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, documents, data folder) and returns a DataFrame.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsight.llm.language import in_known_languages
from flowsight.llm.mixing import mixed_documents
from flowsight.llm.near_duplicates import one_of_each
from flowsight.llm.packing import pack
from flowsight.llm.queries import TOKENIZER
from flowsight.llm.secrets import redact
from flowsight.session import new_output_dir
from flowsight.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language."""
    return in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents until the sources have their weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into token sequences: one row per piece."""
    return pack(docs, TOKENIZER)


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table; each is written to the shared folder and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = new_output_dir(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
