"""Shared building blocks: running totals in an order, blocks of large groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def unit_interval(*columns: Column | str) -> Column:
    """A number in [0, 1) from the hash of the columns: a seeded, repeatable shuffle order."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def drawn(rows: DataFrame, key: str, most: int, ties: list[str] = ()) -> list[Row]:
    """At most ``most`` rows in the driver, drawn by the hash of ``key``.

    A cut of the hashes leaves slightly more than that to be ranked, so the tasks together
    send little more, however many they are.  ``rows`` is read twice and should be saved.
    """
    count = rows.count()
    place = unit_interval(F.lit(5), key)
    if count > most:
        rows = rows.filter(place < (most + 6 * most ** 0.5 + 10) / count)
    return rows.orderBy(place, key, *ties).limit(most).collect()


def running_total(df: DataFrame, group: list[str], place: str, ties: list[str], value: str,
                  name: str, facts: DataFrame | None = None, bucket_rows: int = 5_000) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one in its group.

    ``facts`` may hold more columns about each group, which the rows get as well.

    Rows of a group are ordered by ``place``, a number in [0, 1), then by ``ties``.
    The order is cut into buckets of about ``bucket_rows`` rows, so no task holds
    a large group: bucket sums give each bucket its start, and a window adds up
    within buckets only.  ``df`` is read twice, so it should be a saved table.
    """
    rows = df.groupBy(*group).count().agg(F.max("count")).first()[0] or 1
    cut = df.withColumn("_bucket", F.floor(F.col(place) * F.lit(-(-rows // bucket_rows))))
    keys = [*group, "_bucket"]
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (cut.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
              .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_start"))
    if facts is not None:
        # Joined to the buckets, not to the rows, of which one group may have very many.
        named = facts.select(*[F.col(k).alias(f"_f{i}") for i, k in enumerate(group)],
                             *[c for c in facts.columns if c not in group])
        starts = starts.join(named, [F.col(f"_k{i}").eqNullSafe(F.col(f"_f{i}")) for i in range(len(group))], "left").drop(
            *[f"_f{i}" for i in range(len(group))])
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    inside = Window.partitionBy(*keys).orderBy(place, *ties).rowsBetween(
        Window.unboundedPreceding, -1)
    return (cut.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, same, "left")
            .withColumn(name, (F.col("_start") + F.col("_inside")).cast("long"))
            .drop("_bucket", "_inside", "_start", *[f"_k{i}" for i in range(len(keys))]))


def in_block_pairs(df: DataFrame, node: str, blocks: str) -> DataFrame:
    """Lays the rows of a group out so that any two of them meet in a group of bounded size.

    A group whose column ``blocks`` is n is dealt into n blocks by the hash of
    ``node``.  Each row goes to every pair of blocks that holds its own, named by
    ``_low`` and ``_high``, with ``_block`` saying which block it comes from.
    """
    own = F.pmod(F.xxhash64(node), F.col(blocks))
    return (df.withColumn("_block", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
            .withColumn("_low", F.least("_block", "_other"))
            .withColumn("_high", F.greatest("_block", "_other"))
            .drop("_other", blocks))


def map_groups(df: DataFrame, keys: list[str], order: list[str], schema: str,
               work: Callable[[pa.Table], pa.Table | None]) -> DataFrame:
    """Runs ``work`` on the rows of each key, as one Arrow table sorted by ``order``.

    Spark brings the rows of a key together and sorts them.  Groups must be of
    bounded size.  Many small groups cost little, because a task reads them as a
    stream instead of starting a call for each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group: list[pa.Table] = []
        last = None
        out: list[pa.Table] = []

        def close() -> None:
            if open_group:
                result = work(pa.concat_tables(open_group).combine_chunks())
                if result is not None and result.num_rows:
                    out.append(result)
                open_group.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            columns = [np.asarray(batch.column(k)) for k in keys]
            new = np.zeros(batch.num_rows, dtype=bool)
            for c in columns:
                new[1:] |= c[1:] != c[:-1]
            starts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
            for a, b in zip(starts[:-1], starts[1:]):
                key = tuple(c[a] for c in columns)
                if key != last:
                    close()
                    last = key
                open_group.append(table.slice(a, b - a))
            if len(out) >= 1000:
                yield from pa.concat_tables(out).combine_chunks().to_batches()
                out.clear()
        close()
        if out:
            yield from pa.concat_tables(out).combine_chunks().to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)
