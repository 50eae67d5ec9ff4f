"""The training-data operators on the tables of a data folder, with production settings.

Every function takes the session and the folder and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.binary_search import binary_codes, nearest_codes
from flowsight.llm.collocations import collocations
from flowsight.llm.language import identify_languages
from flowsight.llm.mixing import mix_sources
from flowsight.llm.near_duplicates import near_duplicates
from flowsight.llm.neighbour_graph import near_vectors
from flowsight.llm.packing import pack
from flowsight.llm.quality import score_quality
from flowsight.llm.secrets import scan_secrets
from flowsight.llm.sharding import assign_shards
from flowsight.llm.url_rules import judge_urls
from flowsight.llm.warc import read_archives, write_archives
from flowsight.session import new_output_dir, saved
from flowsight.tables import read_table

TOKENIZER = "word_bpe_49k.json"
# Host, beginning of the path, and what happens to pages there.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    text = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(base, text), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", text), ",").alias("spans"))


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from every document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        "slot", F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, neighbours in content side by side."""
    return pack(read_table(spark, data_dir, "documents"), TOKENIZER)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=80, width=4)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed by the longest rule that fits it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from its labelled neighbours."""
    return identify_languages(read_table(spark, data_dir, "documents"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, as the labelled ones are marked."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def search_nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest binary codes of every hundredth embedding among all embeddings."""
    codes = saved(binary_codes(read_table(spark, data_dir, "embeddings")))
    return nearest_codes(codes, F.col("vec_id") % 100 == 0, k=10)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and lists the records that are read back from there."""
    files = write_archives(read_table(spark, data_dir, "pages"), new_output_dir(spark, "archives"))
    page = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, files, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in every language."""
    return collocations(read_table(spark, data_dir, "documents"))
