"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

A document's set holds its distinct word shingles.  Two documents are linked if
the Jaccard similarity of their sets reaches a threshold, and linked documents
form groups.  The work goes in four steps:

1. One scan hashes every whole text to the size and fingerprint of its set and
   to a MinHash signature.  Two permutations make all coordinates: one scatters
   the shingles over the ring of 32-bit numbers, the other, shifted by k places,
   ranks them for coordinate k.
2. Documents with equal sets are one node from here on.  Nodes that agree on a
   whole band of coordinates meet in a bucket, where full signatures tell which
   might reach the threshold.  Only links that keep these candidates connected
   leave the bucket.
3. The texts of each connected group of candidates are read again and compared on
   their full sets.
4. Confirmed links give the final groups.

Large buckets and groups are compared in blocks of bounded size.  Most members of a
large group are joined by a few of its links, and two that are joined need not meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowsight.llm.components import spanning_links
from flowsight.llm.steps import map_groups
from flowsight.llm.text_arrays import lower_ascii, mix64, slices, span_hashes, word_spans
from flowsight.operators.graph import connected_components
from flowsight.session import saved

BAND_ROWS = 4
BANDS = 28
_CHUNK = 1 << 15
_STEP = np.uint64(0xA24BAED4963EE407)


def shingle_hashes(data: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of lower-cased texts, and where each row's begin.

    A text with fewer than ``width`` words, but at least one, has one shingle:
    its whole word sequence.
    """
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, rows)
    words = span_hashes(data, starts, ends)
    count = np.diff(first)
    padded = np.concatenate((words, np.zeros(width, dtype=np.uint64)))
    position = np.arange(len(words)) - np.repeat(first[:-1], count)
    left = np.repeat(count, count) - position
    mixed = np.zeros(len(words), dtype=np.uint64)
    for j in range(width):
        mixed = np.where(left > j, mixed * _STEP + padded[j: j + len(words)], mixed)
    keep = (left >= width) | (position == 0)
    return mix64(mixed[keep]), np.concatenate(([0], np.cumsum(keep)))[first]


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order.  For short arrays this is much quicker than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def _minima(shingles: np.ndarray, at: np.ndarray, coordinates: int) -> np.ndarray:
    """Per row with shingles, the circulant MinHash coordinates (rows x coordinates)."""
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(at) - 1, coordinates), np.uint32(0xFFFFFFFF))
    filled = np.flatnonzero(np.diff(at))
    for a in range(0, len(places), _CHUNK):
        b = min(a + _CHUNK, len(places))
        first, last = np.searchsorted(at[filled], [a, b - 1], side="right") - [1, 0]
        rows = filled[first:last]
        cuts = np.maximum(at[rows] - a, 0)
        part = places[a:b]
        x, high = np.empty_like(part), np.empty_like(part)
        for k in range(coordinates):
            np.add(part, np.uint32(k), out=x)
            x ^= np.right_shift(x, np.uint32(16), out=high)
            x *= np.uint32(0x7FEB352D)
            x ^= np.right_shift(x, np.uint32(15), out=high)
            x *= np.uint32(0x846CA68B)
            out[rows, k] = np.minimum(out[rows, k], np.minimum.reduceat(x, cuts))
    return out


def _features(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, data, rows in slices(batch.column("text")):
                shingles, at = shingle_hashes(data, rows, width)
                n = len(rows) - 1
                size, print1, print2 = (np.zeros(n, dtype=t) for t in (np.int64, np.uint64, np.uint64))
                for i in range(n):
                    distinct = _distinct(shingles[at[i]: at[i + 1]])
                    size[i] = len(distinct)
                    print1[i], print2[i] = distinct.sum(), mix64(distinct).sum()
                low = _minima(shingles, at, BANDS * BAND_ROWS)
                keys = np.zeros((n, BANDS), dtype=np.uint64)
                for j in range(BAND_ROWS):
                    keys = mix64(keys * _STEP + low[:, j::BAND_ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, n), pa.array(size), pa.array(print1.view(np.int64)),
                    pa.array(print2.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32),
                                             keys.view(np.int64).ravel()),
                    pa.array([x.tobytes() for x in low.astype(np.uint8)], type=pa.binary()),
                ], names=["doc_id", "n_shingles", "print1", "print2", "bands", "signature"])
    return run


def _pairs_of_blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
    """Row numbers of the two blocks that meet; no second one if a block meets itself."""
    block = np.asarray(table["_block"])
    if table["_low"][0].as_py() == table["_high"][0].as_py():
        return np.arange(len(block)), None
    low = block == table["_low"][0].as_py()
    return np.flatnonzero(low), np.flatnonzero(~low)


def _links(ids: np.ndarray, left: list[np.ndarray], right: list[np.ndarray]) -> pa.Table | None:
    """The fewest links that keep connected what the given ones connect."""
    if not left:
        return None
    a, b = spanning_links(len(ids), np.concatenate(left), np.concatenate(right))
    return pa.table({"a": ids[a], "b": ids[b]})


def _candidates(percent: int):
    """Links between the nodes of a bucket whose signatures leave the threshold possible.

    Below five standard deviations under the expected agreement, a true link is
    as good as impossible.
    """
    n, share = BANDS * BAND_ROWS, percent / 100
    least = int(n * share - 5 * (n * share * (1 - share)) ** 0.5)

    def work(table: pa.Table) -> pa.Table | None:
        ids, sizes = np.asarray(table["node"]), np.asarray(table["n_shingles"])
        first, second = _pairs_of_blocks(table)
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, n)
        left, right = [], []
        others = first if second is None else second
        for i in first.tolist():
            rest = others[others > i] if second is None else others
            rest = rest[(100 * sizes[rest] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[rest])]
            if len(rest):
                close = rest[(signatures[rest] == signatures[i]).sum(axis=1) >= least]
                left.append(np.full(len(close), i))
                right.append(close)
        return _links(ids, left, right)
    return work


def _confirmed(percent: int, width: int):
    """Links between the texts of a candidate group, by their full shingle sets."""
    def work(table: pa.Table) -> pa.Table | None:
        ids = np.asarray(table["node"])
        sets = []
        for _, data, rows in slices(table["text"]):
            shingles, at = shingle_hashes(data, rows, width)
            sets += [_distinct(shingles[a:b]) for a, b in zip(at[:-1], at[1:])]
        sizes = np.array([len(s) for s in sets])
        first, second = _pairs_of_blocks(table)
        # An inverted list of the shingles that at least two texts hold.
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        new = np.concatenate(([True], flat[1:] != flat[:-1]))
        held = np.diff(np.append(np.flatnonzero(new), len(flat)))
        number = np.cumsum(new) - 1
        shared = held[number] > 1
        number, owner = number[shared], owner[shared]
        column = np.cumsum(np.concatenate(([True], number[1:] != number[:-1]))) - 1 if len(number) else number
        common = np.zeros((len(first), len(first if second is None else second)), dtype=np.float32)
        row_in = [np.full(len(sets), -1), np.full(len(sets), -1)]
        row_in[0][first] = np.arange(len(first))
        row_in[1][first if second is None else second] = np.arange(common.shape[1])
        for a in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            lo, hi = np.searchsorted(column, [a, a + 4096])
            sides = []
            for at, n in zip(row_in, common.shape):
                part = np.zeros((n, 4096), dtype=np.float32)
                rows = at[owner[lo:hi]]
                part[rows[rows >= 0], column[lo:hi][rows >= 0] - a] = 1
                sides.append(part)
            common += sides[0] @ sides[1].T
        common = common.astype(np.int64)
        other = first if second is None else second
        union = sizes[first][:, None] + sizes[other][None, :] - common
        i, j = np.nonzero((100 * common >= percent * union) & (common > 0))
        return _links(ids, [first[i]], [other[j]])
    return work


def _parts(links: DataFrame, hops: int = 5) -> DataFrame:
    """(node, _part): the smallest node within some ``hops`` links of each linked node.

    Nodes of one part are connected.  Nodes of two parts may be so too, which costs
    comparisons but no links.  Members of a block are two links apart, and every block
    shares members with most blocks of the other deal, so five hops reach nearly all.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.unionByName(both.select("a", F.col("a").alias("b")).distinct())
    parts = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_part"))
    for _ in range(hops - 1):
        parts = both.join(parts, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("_part").alias("_part"))
    return parts


def links_within(members: DataFrame, contents: DataFrame, group: str, limit: int,
                 work: Callable[[pa.Table], pa.Table | None]) -> DataFrame:
    """(a, b): links that keep connected all nodes of a group that ``work`` links.

    ``members`` has the group, node and weight (1 or more) of each member and should be
    saved; ``contents`` has the columns that ``work`` needs for each node.

    Groups above the weight ``limit`` are dealt to blocks of about that weight, twice, and
    compared within the blocks.  That joins nearly all of a group of near copies.  Then only
    the members outside the largest part so far still meet all others, in pairs of
    blocks.  So the work grows with the size of a group times the number of those members.
    """
    found = "a long, b long"
    large = saved(members.groupBy(group).agg(F.ceil(F.sum("weight") / limit).alias("_blocks")).filter("_blocks > 1"))
    deals = F.when(F.col("_blocks").isNull(), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    block = F.pmod(F.xxhash64("_deal", "node"), F.coalesce("_blocks", F.lit(1)))
    dealt = (members.join(large, group, "left").drop("weight").join(contents, "node").withColumn("_deal", F.explode(deals))
             .withColumn("_block", block).withColumns({"_low": F.col("_block"), "_high": F.col("_block")}).drop("_blocks"))
    links = saved(map_groups(dealt, [group, "_deal", "_low", "_high"], ["node"], found, work))
    if large.isEmpty():
        return links

    rows = saved(members.join(large, group).join(_parts(links), "node", "left").select(group, "node", "weight", "_part"))
    largest = F.max(F.when(F.col("_part").isNotNull(), F.struct("weight", "_part")))
    split = (rows.groupBy(group, "_part").agg(F.sum("weight").alias("weight"))
             .groupBy(group).agg(largest.alias("_main"), F.sum("weight").alias("_all"))
             .withColumn("_joined", F.coalesce("_main.weight", F.lit(0))).filter("_all > _joined")
             .select(group, F.col("_main._part").alias("_main"), F.ceil(F.col("_joined") / limit).alias("_joined"),
                     F.ceil((F.col("_all") - F.col("_joined")) / limit).alias("_outside")))
    # Blocks of members outside the largest part come first; the others meet only these.
    outside = F.coalesce(F.col("_part") != F.col("_main"), F.lit(True))
    place = F.xxhash64("node")
    own = F.when(outside, F.pmod(place, "_outside")).otherwise(
        F.col("_outside") + F.pmod(place, F.greatest("_joined", F.lit(1))))
    others = F.col("_outside") + F.when(outside, F.col("_joined")).otherwise(0)
    met = (rows.join(split, group).select(group, "node", own.alias("_block"), others.alias("_others")).join(contents, "node")
           .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_others") - 1)))
           .withColumns({"_low": F.least("_block", "_other"), "_high": F.greatest("_block", "_other")})
           .drop("_other", "_others"))
    return links.unionByName(map_groups(met, [group, "_low", "_high"], ["node"], found, work))


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5,
                    block_rows: int = 1024, block_shingles: int = 1 << 20) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one
    row per input row: doc_id, n_shingles (size of the set), component_id (the
    smallest doc_id reachable over links, itself included) and kept (whether it is
    that smallest one).  A NULL text or one without words has an empty set and no
    links.  Rows that share a doc_id are one node with all their links.  Rows
    without a doc_id get a NULL component and are kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = saved(texts.mapInArrow(
        _features(width), "doc_id long, n_shingles long, print1 long, print2 long, "
                          "bands array<long>, signature binary"))
    equal = ["n_shingles", "print1", "print2"]
    known = features.filter("n_shingles > 0 and doc_id is not null")
    nodes = known.groupBy(*equal).agg(F.min("doc_id").alias("node"))
    copies = known.join(nodes, equal).filter("doc_id <> node").select(
        F.col("doc_id").alias("a"), F.col("node").alias("b"))

    members = saved(known.join(nodes, equal).filter("doc_id = node")
                    .select("node", F.explode("bands").alias("band")).distinct())
    # Buckets with the same members are compared once.
    buckets = (members.groupBy("band").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("node").alias("least"))
        .filter("members > 1").groupBy("members", "who", "least").agg(F.min("band").alias("band")).select("band"))
    signed = known.dropDuplicates(equal).select(*equal, "signature").join(nodes, equal).select(
        "node", "n_shingles", "signature")
    met = saved(members.join(buckets, "band").withColumn("weight", F.lit(1)))
    possible = links_within(met, signed, "band", block_rows, _candidates(percent))
    groups = connected_components(possible, "a", "b")

    least = max(1, block_shingles // block_rows)
    weights = nodes.groupBy("node").agg(F.sum(F.greatest("n_shingles", F.lit(least))).alias("weight"))
    confirmed = links_within(saved(groups.join(weights, "node")), texts.select(F.col("doc_id").alias("node"), "text"),
                             "component", block_shingles, _confirmed(percent, width))
    final = connected_components(confirmed.unionByName(copies), "a", "b")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (features.select("doc_id", "n_shingles").join(final, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def one_of_each(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The same columns, with one document of each group of near-duplicates: the smallest doc_id.

    Of rows that share a doc_id the first text stays.  Rows without a doc_id stay.
    """
    gone = near_duplicates(documents, percent, width).filter(~F.col("kept")).select("doc_id").distinct()
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    order = Window.partitionBy("doc_id", "_own").orderBy("text")
    return (documents.join(gone, "doc_id", "left_anti").withColumn("_own", own)
            .withColumn("_n", F.row_number().over(order)).filter("_n = 1").select(*documents.columns))
