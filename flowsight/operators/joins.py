"""Joins of rows to statistics about their keys, when a few keys hold most of the rows."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 1 << 16


def join_statistics(rows: DataFrame, stats: DataFrame, keys: list[str], size: str,
                    busiest: int = 1000) -> DataFrame:
    """Left join of ``rows`` to ``stats``, which has one row per key, without a task for a busy key.

    ``size`` names the column of ``stats`` that counts the rows of a key; it is left out
    of the result if its name begins with two underscores.  The ``busiest`` keys are
    broadcast, so their rows are matched where they are.  Any other key holds at most one
    in ``busiest`` of all rows.  The second join, by shuffle, deals out the rows that
    are matched already, or have a NULL key, by their hash.
    """
    given = [c for c in stats.columns if c not in keys]
    values = [c for c in given if c != size or not c.startswith("__")]
    # Said for both joins, or Spark would plan the statistics in two ways and compute them twice.
    stats = stats.filter(reduce(and_, [F.col(k).isNotNull() for k in keys]))
    top = (stats.orderBy(F.desc(size), *keys).limit(busiest)
           .select(*[F.col(k).alias(f"__t{i}") for i, k in enumerate(keys)], F.struct(*values).alias("__top")))
    # A number that is always 0, but not a constant that would be taken out of the join's keys.
    rest = stats.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                        *[F.col(v).alias(f"__v{i}") for i, v in enumerate(values)],
                        F.least(F.col(size), F.lit(0)).cast("int").alias("__zero"))
    done = reduce(or_, [F.col(k).isNull() for k in keys], F.col("__top").isNotNull())
    spread = F.when(done, F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int") + 1).otherwise(0)
    same = lambda name: [F.col(k) == F.col(f"__{name}{i}") for i, k in enumerate(keys)]
    out = (rows.join(F.broadcast(top), reduce(and_, same("t")), "left").withColumn("__spread", spread)
           .join(rest, reduce(and_, same("k"), F.col("__spread") == F.col("__zero")), "left"))
    return out.select(*rows.columns, *[F.coalesce(F.col("__top")[v], F.col(f"__v{i}")).alias(v) for i, v in enumerate(values)])
