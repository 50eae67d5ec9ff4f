"""URL filters as a range join in sorted order, in built-in functions only.

A rule names a host with its subdomains and the beginning of a path.  The key of a
host and path is the host's labels in reverse order, a slash and the path, so
all URLs under a rule lie in one interval of keys that starts at the rule's own key.
Intervals are either apart or nested.  A sweep over URLs and rules in key order
therefore needs only the last rule passed and the stack of rules it is nested
in: if any rule holds the URL, it is on that stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowsight.session import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, depth: Column, path: Column) -> Column:
    last = F.reverse(F.slice(labels, F.size(labels) - depth + 1, depth))
    return F.concat(F.array_join(last, "."), F.lit("/"), path)


def _stacked(rules: DataFrame) -> DataFrame:
    """Each rule's key with its stack: itself and all rules it is nested in."""
    labels = F.split("host", r"\.")
    keyed = (rules.groupBy("host", "path").agg(F.max("action").alias("action"))
             .withColumn("key", _key(labels, F.size(labels), F.col("path")))
             .withColumn("rule", F.struct(F.length(F.concat("host", "path")).alias("length"), "key", "host",
                                          "path", "action")))
    # A rule is nested in those whose path begins its own; a host of its own keeps subdomains apart.
    outer = keyed.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("rule").alias("outer"))
    cuts = (keyed.withColumn("_cut", F.explode(F.sequence(F.lit(0), F.length("path"))))
            .withColumn("_start", F.expr("substring(path, 1, _cut)")))
    return (cuts.join(outer, (F.col("host") == F.col("_host")) & (F.col("_start") == F.col("_path")))
            .groupBy("key").agg(F.sort_array(F.collect_list("outer"), asc=False).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The longest fitting rule of every URL.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  ``rules`` has host,
    path and action.  A rule fits its host and all subdomains if the URL's path
    starts with the rule's.  Of several, the one with the longest host and path
    wins, and then the one with the longest host.  Returns one row per input row:
    page_id, host, path, rule (host and path of the rule, or NULL) and verdict
    (its action, or ``otherwise``).  A NULL url or one without ``://`` has an empty
    host and path, which no rule fits.

    A URL is swept once for each number of labels that rules have (``org`` has one,
    ``example.org`` two).  Keys are dealt into ranges with equal keys spread by row,
    so a very common host or URL does not stay with one task.
    """
    urls = saved(pages.select("page_id", url_host(F.col("url").cast("string")).alias("host"),
                              url_path(F.col("url").cast("string")).alias("path"))
                 .withColumn("row", F.monotonically_increasing_id()))
    stacked = saved(_stacked(rules))
    labels = F.split("host", r"\.")
    depths = sorted(r[0] for r in rules.select(F.size(labels)).distinct().collect())
    depth = F.explode(F.filter(F.array(*[F.lit(d) for d in depths]).cast("array<int>"),
                               lambda d: d <= F.size(labels)))
    points = (urls.filter("host <> ''").withColumn("depth", depth)
              .select(_key(labels, F.col("depth"), F.col("path")).alias("key"), "row",
                      F.lit(None).cast(stacked.schema["stack"].dataType).alias("stack")))
    events = points.unionByName(stacked.select("key", F.lit(-1).cast("long").alias("row"), "stack"))
    # A rule stands before all URLs of its own key, also if these fill several ranges.
    ranges = saved(events.repartitionByRange("key", F.col("stack").isNull(), F.xxhash64("row"))
                   .withColumn("part", F.spark_partition_id()))
    # The last rule before a range is open at its start; there is one row per range.
    parts = ranges.groupBy("part").agg(F.max(F.when(F.col("stack").isNotNull(), F.struct("key", "stack"))).alias("last"))
    carried = parts.select("part", F.last("last", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))["stack"].alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", F.col("stack").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = (ranges.withColumn("open", F.last("stack", ignorenulls=True).over(sweep))
             .filter("row >= 0").join(F.broadcast(carried), "part", "left")
             .withColumn("fit", F.get(F.filter(F.coalesce("open", "carried"),
                                            lambda r: F.col("key").startswith(r["key"])), F.lit(0)))
             .filter("fit is not null").groupBy("row").agg(
                 F.max(F.struct("fit.length", F.length("fit.host").alias("labels"), "fit.host", "fit.path",
                                "fit.action")).alias("best")))
    return urls.join(swept, "row", "left").select(
        "page_id", "host", "path", F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.action", F.lit(otherwise)).alias("verdict"))
