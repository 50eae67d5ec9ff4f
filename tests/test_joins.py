"""Joins to statistics when one key holds nearly all rows, on rows made up for the test."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from flowsight.operators.graph import connected_components
from flowsight.operators.joins import join_statistics


def busy_rows(spark, n=20_000):
    """Nine in ten rows share a key; some keys are NULL."""
    key = F.when(F.col("id") % 10 > 0, "busy").when(F.col("id") % 100 > 0, F.col("id").cast("string"))
    return spark.range(n).select(key.alias("host"), "id")


def test_a_busy_key_is_spread_over_tasks(spark):
    rows = busy_rows(spark)
    stats = rows.filter("host is not null").groupBy("host").agg(F.count("*").alias("__n"), F.max("id").alias("last"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for k, v in zip(before, ("-1", "false")):
            spark.conf.set(k, v)
        joined = join_statistics(rows, stats, ["host"], "__n", busiest=5)
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        got = joined.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(per_task) == 4 and max(per_task) < 1.2 * min(per_task)
    last = {}
    for r in got:
        last[r.host] = max(last.get(r.host, 0), r.id)
    assert joined.columns == ["host", "id", "last"] and len(got) == 20_000
    assert all(r.last == (last[r.host] if r.host is not None else None) for r in got)


def test_statistics_of_several_keys_keep_their_size(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None)], "x int, y string")
    stats = rows.groupBy("x", "y").agg(F.count("*").alias("n"))
    for busiest in (1, 100):
        got = join_statistics(rows, stats, ["x", "y"], "n", busiest).collect()
        assert Counter(map(tuple, got)) == Counter({(1, "a", 2): 2, (1, "b", 1): 1, (2, None, None): 1})


def test_hub_nodes_join_all_their_neighbours(spark):
    links = [(500, i) for i in range(400)] + [(i, i + 1) for i in range(1000, 1040)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()}
    assert got == {**{i: 0 for i in [*range(400), 500]}, **{i: 1000 for i in range(1000, 1041)}}
