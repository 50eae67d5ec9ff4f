"""Exact k nearest binary codes by incremental multi-index hashing.

A code is the sides of 64 random planes on which a vector lies.  It is cut into
segments, each with its own index.  Codes within distance ``m (r + 1) - 1`` of each
other agree up to r bits in at least one of m segments.  So a query looks up its own
segment values first, then those one bit away, and so on, and stops once its kth
match lies within the distance that the lookups cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowsight.llm.vectors import packed, signs, unit_rows, usable_vectors
from flowsight.session import saved

SEGMENTS, SEGMENT_BITS = 4, 16


def binary_codes(embeddings: DataFrame, seed: int = 5) -> DataFrame:
    """(vec_id, code) of all vectors that are not NULL, zero or without a finite value."""
    bits = SEGMENTS * SEGMENT_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, _ = unit_rows(packed(batch.column("vector")).to_pylist())
                code = np.packbits(signs(x, seed, bits), axis=1).view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(code)], names=["vec_id", "code"])

    return usable_vectors(embeddings).mapInArrow(run, "vec_id long, code long")


def _segments(code: Column) -> Column:
    """An array of (segment, value)."""
    return F.array(*[F.struct(F.lit(i).alias("segment"),
                              F.shiftrightunsigned(code, i * SEGMENT_BITS).bitwiseAND((1 << SEGMENT_BITS) - 1).alias("value"))
                     for i in range(SEGMENTS)])


def nearest_codes(codes: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest other codes of every query row, by (distance, vec_id).

    ``codes`` has ``vec_id`` and ``code`` and should be saved; ``is_query`` tells the query rows.
    Returns query_id, rank (from 1), vec_id, distance and radius (bits changed in a
    segment until the result was certain).  There are fewer rows if fewer codes exist.
    A repeated vec_id counts as often as it occurs.
    """
    spark = codes.sparkSession
    # Of equal codes only the first k + 1 ids can be among the k nearest of any query.
    same = Window.partitionBy("code").orderBy("vec_id")
    distinct = saved(codes.withColumn("_n", F.row_number().over(same)).filter(F.col("_n") <= k + 1)
                     .groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    index = saved(distinct.select("code", F.inline(_segments(F.col("code")))))
    ranges = range(1 << SEGMENT_BITS)
    # All changes of a segment by r bits: 65,536 numbers in total.
    changes = {r: [m for m in ranges if m.bit_count() == r] for r in range(SEGMENT_BITS + 1)}
    waiting = saved(codes.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("code").alias("query_code"))
                    .distinct().withColumn("best", F.array().cast("array<struct<distance:int,least:bigint,code:bigint>>"))
                    .withColumn("bound", F.lit(SEGMENTS * SEGMENT_BITS)))
    done = []
    for radius in range(SEGMENT_BITS + 1):
        change = spark.createDataFrame([(radius, changes[radius])], "radius int, masks array<long>")
        probes = (waiting.groupBy("query_code").agg(F.max("bound").alias("bound")).withColumn("radius", F.lit(radius))
                  .select("query_code", "bound", "radius", F.inline(_segments(F.col("query_code"))))
                  .join(F.broadcast(change), "radius").withColumn("mask", F.explode("masks"))
                  .select("query_code", "bound", F.col("segment").alias("_segment"),
                          F.col("value").bitwiseXOR(F.col("mask")).alias("_value")))
        # A code farther than the kth match so far cannot be in the result, so it never leaves the join.
        distance = F.bit_count(F.col("query_code").bitwiseXOR(F.col("code")))
        met = (probes.join(index, (F.col("segment") == F.col("_segment")) & (F.col("value") == F.col("_value"))
                           & (distance <= F.col("bound")))
               .select("query_code", "code", distance.alias("distance")).distinct())
        nearest = Window.partitionBy("query_code").orderBy("distance", "least")
        found = (met.join(distinct.select("code", F.col("ids")[0].alias("least")), "code")
                 .withColumn("_n", F.row_number().over(nearest)).filter(F.col("_n") <= k + 1)
                 .groupBy("query_code").agg(F.collect_list(F.struct("distance", "least", "code")).alias("new")))
        merged = F.slice(F.array_sort(F.array_union("best", F.coalesce("new", F.array().cast(
            "array<struct<distance:int,least:bigint,code:bigint>>")))), 1, k + 1)
        waiting = waiting.join(found, "query_code", "left").select("query_id", "query_code", "bound", merged.alias("best"))
        answers = (waiting.withColumn("near", F.explode_outer("best")).select("query_id", "query_code", "best", "near.*")
                   .join(distinct, "code", "left").withColumn("vec_id", F.explode_outer("ids"))
                   .filter("vec_id is null or vec_id <> query_id"))
        order = Window.partitionBy("query_id").orderBy(F.col("vec_id").isNull(), "distance", "vec_id")
        ranked = answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        covered = SEGMENTS * (radius + 1) - 1
        kth = F.max(F.when((F.col("rank") == k) & F.col("vec_id").isNotNull(), F.col("distance"))).over(
            Window.partitionBy("query_id"))
        state = saved(ranked.withColumn("kth", kth).withColumn("certain", F.coalesce(F.col("kth") <= covered, F.lit(False))))
        certain = F.lit(True) if radius == SEGMENT_BITS else F.col("certain")
        done.append(state.filter(certain & F.col("vec_id").isNotNull()).select(
            "query_id", "rank", "vec_id", "distance", F.lit(radius).alias("radius")))
        known = state.groupBy("query_id").agg(F.max("kth").alias("kth"), F.bool_or(certain).alias("certain"))
        left = waiting.join(known, "query_id", "left").filter(~F.coalesce("certain", F.lit(False))).select(
            "query_id", "query_code", "best", F.coalesce("kth", "bound").alias("bound"))
        if radius == SEGMENT_BITS or left.isEmpty():
            break
        waiting = saved(left)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out
