"""Mixing sources to target weights by Sainte-Laguë apportionment, in built-in functions only.

Every source has a weight.  The mix has as many words as the input, and equal
blocks of words are the seats that sources win by the highest quotients
``target / (2 j - 1)``.  The documents of a source stand in a seeded random order,
and its seats take blocks from there, starting again at the front if they take
more than the source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowsight.llm.steps import running_total, unit_interval
from flowsight.session import saved

WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Gives the sources, in order of their code points with NULL last, the weights in turn."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    given = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(
        given, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))


def capped_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Adds ``target``: each source's share of all words by weight, at most ``most_repeats`` x its size.

    What the cap takes off is shared again by weight.  The fixed point has a closed
    form: with sources ordered by the price (cap / weight) at which they are full,
    the common price is the highest one that any prefix of full sources leaves.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    by_price = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    full = by_price.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_price.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    price = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(full), F.lit(0.0))) / (
        F.sum("weight").over(rest))
    return (sources.withColumn("_price", price)
            .withColumn("target", F.least(cap, F.max("_price").over(everything) * F.col("weight")))
            .drop("_price"))


def _seats(divisor: Column) -> Column:
    return F.floor(F.col("target") / divisor + 0.5)


def shard_quotas(targets: DataFrame, shards: int, block_words: int) -> DataFrame:
    """(source, shard, blocks): how many blocks each output shard takes from each source.

    The first m shards together hold the Sainte-Laguë apportionment of their
    blocks, so quotas are whole numbers and rounding never adds up over shards.
    Seats that a source wins for certain are counted by a formula.  Only the
    quotients near the last seat are ranked: at most two for each source and shard.
    """
    upto = (targets.filter("target > 0")
            .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards)))))
    per_shard = Window.partitionBy("shard")
    total, n = F.sum("target").over(per_shard), F.count("*").over(per_shard)
    house = F.round(total / block_words * F.col("shard") / shards)
    sure = F.when(house > n / 2, _seats(total / (house - n / 2))).otherwise(F.lit(0))
    possible = _seats(total / (house + n / 2 + 1))
    bounds = upto.select("source", "shard", "target", house.alias("house"), sure.cast("long").alias("sure"),
                         possible.cast("long").alias("possible"))
    open_seats = F.col("house") - F.sum("sure").over(per_shard)
    ranked = (bounds.withColumn("open", open_seats)
              .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.greatest("possible", F.col("sure") + 1))))
              .withColumn("rank", F.row_number().over(per_shard.orderBy(
                  (F.col("target") / (2 * F.col("seat") - 1)).desc(), F.col("source").isNull(), "source", "seat"))))
    won = ranked.groupBy("source", "shard").agg(
        (F.first("sure") + F.sum((F.col("rank") <= F.col("open")).cast("long"))).alias("won"))
    earlier = F.lag("won", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return won.select("source", "shard", (F.col("won") - earlier).alias("blocks"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), shards: int = 8,
                block_words: int = 16, most_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns one
    row per input row: doc_id, source, size (words of the text, 0 for NULL),
    source_size and target (of its source) and taken (words in the mix; repeats
    count, and at most ``most_repeats`` times the size).  Each source takes its
    target to within half a block, so only one of its documents is taken in part.
    NULL is a source of its own.  An empty table gives an empty result.
    """
    sized = saved(documents.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("place", unit_interval(F.lit(seed), "doc_id")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(capped_targets(cycled_weights(sources, weights), most_repeats))
    quotas = shard_quotas(targets, shards, block_words).groupBy(
        F.col("source").alias("of")).agg(F.sum("blocks").alias("blocks"))
    plan = (targets.join(quotas, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target",
        F.least(F.coalesce(F.col("blocks") * block_words, F.lit(0)),
                F.col("source_size") * most_repeats).cast("long").alias("quota")))
    placed = running_total(sized, ["source"], "place", ["doc_id", "size"], "size", "start", facts=plan)
    return placed.select("doc_id", "source", "size", "source_size", "target", _taken().alias("taken"))


def _taken() -> Column:
    """Whole passes over the source, and what the last, partial pass reaches of this document."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("quota") / F.col("source_size"))).otherwise(0)
    left = F.col("quota") - passes * F.col("source_size") - F.col("start")
    return (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long")


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: the input's columns, with one row per copy of a document.

    A document taken in part keeps that many words from its beginning.  Documents
    of which nothing is taken go; rows with no words take no room and stay.
    """
    taken = mix_sources(documents, **settings).groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size")).agg(
        F.max("taken").alias("_taken"))
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    whole = F.when(F.col("_size") > 0, F.floor(F.col("_taken") / F.col("_size"))).otherwise(1)
    part = F.when(F.col("_size") > 0, F.col("_taken") % F.col("_size")).otherwise(0)
    copies = F.concat(F.array_repeat(F.lit(0).cast("long"), whole.cast("int")),
                      F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<long>")))
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    rows = (documents.withColumn("_words", size)
            .join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_words") == F.col("_size")))
            .withColumn("_cut", F.explode(copies)))
    text = F.when(F.col("_cut") == 0, F.col("text")).otherwise(
        F.array_join(F.slice(pieces, 1, F.col("_cut").cast("int")), ""))
    return rows.withColumn("text", text).select(*documents.columns)
