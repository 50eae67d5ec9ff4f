"""Shards of equal size by Karmarkar-Karp differencing.

Documents with equal texts form a group that should stay in one shard.  A partial
partition is a list of sums, one for each shard, that starts with one group alone.
Differencing keeps taking the two partial partitions with the largest spread and
joins them in opposite order, so that the large sums of one meet the small ones of
the other.  Because the result of a block of groups is again a partial partition,
blocks are solved in parallel, and then their results are joined in the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.steps import map_groups, running_total, unit_interval
from flowsight.session import saved


def difference(sums: np.ndarray) -> np.ndarray:
    """Joins partial partitions (one per row, one column per shard) until one is left.

    Returns, for each row and column, the shard of the result that it went to.
    """
    n, shards = sums.shape
    order = [np.argsort(-row, kind="stable") for row in sums]
    parts = [row[o] for row, o in zip(sums, order)]
    heap = [(-int(p[0] - p[-1]), i) for i, p in enumerate(parts)]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heap[0]
        total = parts[a] + parts[b][::-1]
        rank = np.argsort(-total, kind="stable")
        joined.append((a, b, rank))
        parts.append(total[rank])
        parts[a] = parts[b] = None
        heapq.heapreplace(heap, (-int(total[rank[0]] - total[rank[-1]]), len(parts) - 1))
    # Walk back from the result: where each place of a joined partition came from.
    place = {len(parts) - 1: np.arange(shards)}
    for i in range(len(joined) - 1, -1, -1):
        a, b, rank = joined[i]
        went = np.empty(shards, dtype=np.int64)
        went[rank] = place.pop(n + i)
        place[a], place[b] = went, went[::-1]
    out = np.empty((n, shards), dtype=np.int64)
    for i in range(n):
        out[i, order[i]] = place[i]
    return out


def _solve(shards: int):
    """Solves a block: which column of the block's sums each column of its parts belongs to."""
    def work(table: pa.Table) -> pa.Table:
        names, column, total = (np.asarray(table[c]) for c in ("part", "column", "bytes"))
        parts, row = np.unique(names, return_inverse=True)
        sums = np.zeros((len(parts), shards), dtype=np.int64)
        sums[row, column] = total
        went = difference(sums)[row, column]
        return pa.table({"block": table["block"], "part": names, "column": column.astype(np.int32),
                         "bytes": total, "went": went.astype(np.int32)})
    return work


def assign_shards(documents: DataFrame, shards: int = 24, block_groups: int = 20_000) -> DataFrame:
    """Puts every document into a shard so that all shards have nearly equal bytes.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: doc_id, size (bytes of the UTF-8 text plus 8, so 8 for NULL), text_crc32
    (of the same bytes), shard and slot (its place in the shard, without gaps from 0).
    Equal texts share a shard, NULL being the same as empty.  Only a group with more
    bytes than a shard's fair share is cut, into the fewest parts that fit.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = saved(documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("same")).withColumn("place", unit_interval("doc_id", "same")))
    total = sized.agg(F.sum("size")).first()[0] or 0
    fair = max(1, total // shards)
    # The hottest group can hold a third of all rows; its parts are dealt by document.
    groups = sized.groupBy("same").agg(F.sum("size").alias("bytes"), F.max("size").alias("most"))
    cut = groups.select(F.col("same").alias("_same"), F.ceil(F.col("bytes") / F.greatest(
        F.lit(1), F.lit(fair) - F.col("most"))).alias("pieces")).filter(F.lit(fair) < F.col("bytes"))
    # Fewer groups than shards can be above the fair share, so their list is tiny.
    keyed = saved(sized.join(F.broadcast(cut), F.col("same") == F.col("_same"), "left").select(
        "doc_id", "size", "text_crc32", "place",
        F.xxhash64("same", F.floor(F.col("place") * F.coalesce("pieces", F.lit(1)))).alias("part")))
    parts = keyed.groupBy("part").agg(F.sum("size").alias("bytes")).withColumn("column", F.lit(0))
    levels = []
    count = parts.count()
    while count > 1:
        blocks = -(-count // block_groups)
        level = saved(map_groups(
            parts.withColumn("block", F.pmod(F.xxhash64("part"), F.lit(blocks))), ["block"], ["part", "column"],
            "block long, part long, column int, bytes long, went int", _solve(shards)))
        levels.append(level)
        parts = level.groupBy(F.col("block").alias("part"), F.col("went").alias("column")).agg(
            F.sum("bytes").alias("bytes"))
        count = blocks
    where = keyed.select("part").distinct().withColumn("shard", F.lit(0)).withColumn("top", F.col("part"))
    for level in levels:
        step = level.select(F.col("part").alias("_part"), F.col("column").alias("_column"), "block", "went")
        where = (where.join(step, (F.col("top") == F.col("_part")) & (F.col("shard") == F.col("_column")))
                 .select("part", F.col("went").alias("shard"), F.col("block").alias("top")))
    placed = saved(keyed.join(where.drop("top"), "part").withColumn("one", F.lit(1)))
    return running_total(placed, ["shard"], "place", ["doc_id", "text_crc32"], "one", "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
