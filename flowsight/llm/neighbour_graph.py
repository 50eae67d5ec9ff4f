"""Links between near vectors by NN-descent.

Random planes deal the vectors into small buckets, whose members give every vector
its first neighbours.  Then neighbours of neighbours are compared with each other
again and again, as they are likely to be near as well.  Lists whose last entry
still reaches the threshold are saturated and get room for more.  Lists hold only the
nearest, so the links that join all near members of a bucket are kept besides them.
Some vectors are compared with all others to audit how many links the graph has
found, which tells when to stop.  At last, vectors that links join are compared with each other exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowsight.llm.components import spanning_links
from flowsight.llm.steps import drawn, in_block_pairs, map_groups
from flowsight.llm.vectors import packed, signs, unit_rows, usable_vectors
from flowsight.operators.graph import connected_components
from flowsight.session import saved

EDGES = "u long, w long, cosine double"


def _best_partners(keep: int, threshold: float):
    """Each member's nearest others in its group, and links that join all near members."""
    def work(table: pa.Table) -> pa.Table | None:
        ids = np.asarray(table["node"])
        if len(ids) < 2:
            return None
        x, sizes = unit_rows(table["vector"].to_pylist())
        cosine = np.where(sizes[:, None] == sizes, x @ x.T, -1.0)
        np.fill_diagonal(cosine, -2.0)
        top = np.argpartition(-cosine, min(keep, len(ids) - 1) - 1, axis=1)[:, :keep]
        # Joined nodes need not be near each other, so only their link counts: it has the threshold as cosine.
        joined, root = spanning_links(len(ids), *np.nonzero(np.triu(cosine >= threshold, 1)))
        u = np.repeat(np.arange(len(ids)), top.shape[1])
        return pa.table({"u": ids[np.concatenate([u, joined])], "w": ids[np.concatenate([top.ravel(), root])],
                         "cosine": np.concatenate([cosine[u, top.ravel()], np.full(len(joined), threshold)])})
    return work


def _enough_tables(threshold: float, bits: int, least: int) -> int:
    """Tables in which nine of ten pairs at the threshold share a bucket at least once."""
    missed = 1 - (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** bits
    return max(least, int(np.ceil(np.log(0.1) / np.log(missed)))) if 0 < missed < 1 else least


def _count_links(threshold: float):
    """How many other vectors each one is linked with, between two blocks of a component."""
    def work(table: pa.Table) -> pa.Table:
        ids, weight, block = (np.asarray(table[c]) for c in ("node", "copies", "_block"))
        x, sizes = unit_rows(table["vector"].to_pylist())
        near = (x @ x.T >= threshold) & (sizes[:, None] == sizes)
        if table["_low"][0].as_py() != table["_high"][0].as_py():
            near &= block[:, None] != block
        np.fill_diagonal(near, False)
        return pa.table({"node": ids, "n": near @ weight})
    return work


def near_vectors(embeddings: DataFrame, threshold: float = 0.9, neighbours: int = 10, tables: int = 8,
                 bucket_rows: int = 128, refinements: int = 5, least_recall: float = 0.99,
                 audited: int = 256, block_rows: int = 1024, seed: int = 11) -> DataFrame:
    """Groups of vectors with a cosine of ``threshold`` or more.

    Needs ``vec_id`` and ``embedding``; other columns are ignored.  Returns one row per
    input row: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable over links, itself included) and kept (whether it is that
    smallest one).  Vectors that are NULL, zero or hold NULL or non-finite numbers have no
    links, nor have vectors of different lengths with each other.  Equal vectors are
    one node that counts its copies.  The graph is refined until the audit finds
    ``least_recall`` of all links joined.  Lists grow for ``refinements`` turns (1 or more);
    if four times as many are not enough, a RuntimeError tells the recall.
    """
    def pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), packed(batch.column("vector"))],
                                             names=["vec_id", "vector"])

    vectors = saved(usable_vectors(embeddings).mapInArrow(pack_vectors, "vec_id long, vector binary"))
    nodes = saved(vectors.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    count = nodes.count()

    # Bits per code so that a bucket has about bucket_rows vectors if they are spread evenly.
    bits = max(0, min(54, (count // bucket_rows).bit_length()))
    tables = _enough_tables(threshold, bits, tables)

    def deal(turn: int) -> DataFrame:
        """Partners from buckets of planes that are new in every turn."""
        def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x, _ = unit_rows(batch.column("vector").to_pylist())
                    for t in range(tables):
                        code = (signs(x, seed + turn * tables + t, bits) @ (1 << np.arange(bits, dtype=np.int64))
                                if bits else np.zeros(len(x), np.int64))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(code.astype(np.int64) * tables + t), batch.column("node"), batch.column("vector")],
                            names=["bucket", "node", "vector"])

        dealt = saved(nodes.mapInArrow(buckets, "bucket long, node long, vector binary"))
        # Buckets that dense regions overfill are dealt on by hash.
        sizes = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / (4 * bucket_rows)).alias("parts"))
        part = F.pmod(F.xxhash64("node", "bucket", F.lit(turn)), "parts")
        return map_groups(dealt.join(sizes, "bucket").withColumn("part", part).drop("parts"),
                          ["bucket", "part"], ["node"], EDGES, _best_partners(neighbours, threshold))

    truth = _audit(nodes, threshold, audited)
    graph = links = None
    found = saved(deal(0))
    for turn in range(4 * refinements + 1):
        every = found if graph is None else found.unionByName(graph)
        near = found.filter(F.col("cosine") >= threshold).select("u", "w")
        links = near if links is None else links.unionByName(near)
        # A list holds its nearest; near ones may fill more and more room.
        order = Window.partitionBy("u").orderBy(F.col("cosine").desc(), "w")
        room = F.when(F.col("cosine") >= threshold, neighbours << min(turn, refinements)).otherwise(neighbours)
        graph = saved(every.groupBy("u", "w").agg(F.max("cosine").alias("cosine"))
                      .withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= room).drop("_n"))
        if turn:
            groups = saved(connected_components(links, "u", "w"))
            recall = _recall(truth, groups)
            if recall >= least_recall:
                break
            if turn == 4 * refinements:
                raise RuntimeError(f"only {recall:.3f} of the audited links are joined after {turn} refinements")
            links = groups.select(F.col("node").alias("u"), F.col("component").alias("w"))
        lists = graph.select(F.col("u").alias("centre"), F.col("w").alias("node")).unionByName(
            graph.select(F.col("w").alias("centre"), F.col("u").alias("node"))).distinct()
        shuffled = Window.partitionBy("centre").orderBy(F.xxhash64("centre", "node", F.lit(turn)))
        members = (lists.withColumn("_n", F.row_number().over(shuffled)).filter(F.col("_n") <= 3 * neighbours).drop("_n")
                   .unionByName(nodes.select(F.col("node").alias("centre"), "node")))
        found = map_groups(members.join(nodes.select("node", "vector"), "node"), ["centre"], ["node"], EDGES,
                           _best_partners(3, threshold))
        found = saved(found.unionByName(deal(turn)) if turn else found)

    # Compare all vectors of a component with each other, which counts every link in it.
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    joined = groups.join(blocks, "component").join(nodes, "node")
    counts = map_groups(in_block_pairs(joined, "node", "blocks"), ["component", "_low", "_high"], ["node"],
                        "node long, n long", _count_links(threshold)).groupBy("node").agg(F.sum("n").alias("n"))
    known = (nodes.join(groups, "node", "left").join(counts, "node", "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = vectors.join(known, "vector").groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"),
                    F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept")))


def _audit(nodes: DataFrame, threshold: float, audited: int, least_links: int = 100, most: int = 4096) -> DataFrame:
    """All links of ``audited`` vectors, drawn by hash, from comparing them with every vector.

    Where links are rare, up to ``most`` vectors are drawn to find ``least_links``.
    """
    sample = drawn(nodes.select("node", "vector"), "node", audited)
    ids = np.array([r["node"] for r in sample], dtype=np.int64)
    chosen = [bytes(r["vector"]) for r in sample]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n and chosen:
                x, sizes = unit_rows(chosen + batch.column("vector").to_pylist())
                own = np.asarray(batch.column("node"))
                for k in range(0, len(chosen), 256):
                    some = slice(k, min(k + 256, len(chosen)))
                    near = ((x[some] @ x[-n:].T >= threshold) & (sizes[some, None] == sizes[-n:])
                            & (ids[some, None] != own))
                    a, b = np.nonzero(near)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some][a]), pa.array(own[b])], names=["a", "b"])

    truth = saved(nodes.select("node", "vector").mapInArrow(compare, "a long, b long"))
    if len(sample) == audited < most and truth.count() < least_links:
        return _audit(nodes, threshold, min(4 * audited, most), least_links, most)
    return truth


def _recall(truth: DataFrame, groups: DataFrame) -> float:
    """Share of the audited links whose ends the graph has joined; 1 if there are no links."""
    def at(end: str) -> DataFrame:
        return groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in"))

    joined = truth.join(at("a"), "a", "left").join(at("b"), "b", "left")
    share = joined.agg(F.avg(F.coalesce(F.col("a_in") == F.col("b_in"), F.lit(False)).cast("double"))).first()[0]
    return 1.0 if share is None else share
