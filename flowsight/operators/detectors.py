"""Statistical threshold detectors: mean + k standard deviations over groups.

A detector counts distinct values per group, takes the mean and sample
standard deviation of those counts over all groups and flags groups above
``mean + k * sd``.  Among n groups the largest possible z-score is
(n - 1) / sqrt(n), so a 35-sigma rule needs at least 1,227 groups to fire.
Thresholds stay inside the plan as one-row scalar subqueries; nothing is
collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.operators.joins import join_statistics
from flowsight.operators.stats import distinct_by, sigma_threshold
from flowsight.schemas import DPORT, DST, IDENTITY, SRC

FLOOD_K = 35.0
HORIZONTAL_K = 1.0
VERTICAL_K = 50.0


def mark_members(df: DataFrame, members: DataFrame, on: list[str], flag: str) -> DataFrame:
    """All rows of ``df`` with a boolean ``flag``: whether their key is in ``members``.

    A mark semi-join: a left join to the distinct member keys keeps every
    row exactly once; adaptive execution broadcasts the member set when it
    is small.
    """
    keys = members.select(*on).distinct().withColumn("__member", F.lit(True))
    return (df.join(keys, on, "left")
            .withColumn(flag, F.coalesce(F.col("__member"), F.lit(False))).drop("__member"))


def flood_groups(keys: DataFrame) -> DataFrame:
    return distinct_by(keys, [DST], SRC, "distinctSourceCount")


def horizontal_groups(keys: DataFrame) -> DataFrame:
    return distinct_by(keys, [SRC, DPORT], DST, "distinctDestCount")


def vertical_groups(keys: DataFrame) -> DataFrame:
    return distinct_by(keys, [SRC, DST], DPORT, "distinctDestPortCount")


def _flagged(groups: DataFrame, column: str, k: float) -> DataFrame:
    stats = sigma_threshold(groups, column, k)
    mean, threshold = stats.select("mean").scalar(), stats.select("threshold").scalar()
    return (groups.where(F.col(column).cast("double") > threshold)
            .withColumns({"mean": mean, "threshold": threshold}))


def detect_flood(keys: DataFrame, k: float = FLOOD_K) -> DataFrame:
    """Every flow key with Binary_Label 1 and prediction 'C1' when its destination is flagged.

    A destination is flagged when its distinct source count exceeds
    mean + k sd over destinations (strictly); unflagged rows get 0 and ''.
    """
    flagged = _flagged(flood_groups(keys), "distinctSourceCount", k)
    marked = mark_members(keys.select(*IDENTITY), flagged, [DST], "__flood")
    return marked.select(
        *IDENTITY,
        F.col("__flood").cast("int").alias("Binary_Label"),
        F.when(F.col("__flood"), F.lit("C1")).otherwise(F.lit("")).alias("prediction"))


def _scan(groups: DataFrame, column: str, k: float, keys: list[str]) -> DataFrame:
    flagged = _flagged(groups, column, k)
    total = flagged.agg(F.coalesce(F.sum(column), F.lit(0)).cast("long")).scalar()
    return flagged.select(*keys, F.col(column).cast("long").alias(column), "mean", "threshold",
                          total.alias("flagged_sum"))


def detect_horizontal_scan(keys: DataFrame, k: float = HORIZONTAL_K) -> DataFrame:
    """(source, destination port) groups reaching unusually many destinations.

    Reports each flagged group with its count, the mean, the threshold and
    the summed count of all flagged groups.  Rows with a NULL port are
    dropped before grouping.
    """
    return _scan(horizontal_groups(keys), "distinctDestCount", k, [SRC, DPORT])


def detect_vertical_scan(keys: DataFrame, k: float = VERTICAL_K) -> DataFrame:
    """(source, destination) address pairs probing unusually many destination ports."""
    return _scan(vertical_groups(keys), "distinctDestPortCount", k, [SRC, DST])


def caught_flows(flows: DataFrame, size: str, flood_k: float = FLOOD_K, horizontal_k: float = HORIZONTAL_K,
                 vertical_k: float = VERTICAL_K) -> DataFrame:
    """The flows that belong to a flagged group, with the names of their ``detectors``.

    ``size`` names a column of numbers that is kept; the other columns are the flow identity.
    Flagged groups hold many flows by nature, so their flows are matched where they are.
    """
    out, names = flows.select(*IDENTITY, size), []
    for name, groups, count, keys, k in (
            ("flood", flood_groups(flows), "distinctSourceCount", [DST], flood_k),
            ("horizontal_scan", horizontal_groups(flows), "distinctDestCount", [SRC, DPORT], horizontal_k),
            ("vertical_scan", vertical_groups(flows), "distinctDestPortCount", [SRC, DST], vertical_k)):
        out = join_statistics(out, _flagged(groups, count, k).select(*keys, count), keys, count)
        names.append(F.when(F.col(count).isNotNull(), F.lit(name)))
    return out.select(*IDENTITY, size, F.array_compact(F.array(*names)).alias("detectors")).where(
        F.size("detectors") > 0)


def detector_summary(keys: DataFrame, flood_k: float = FLOOD_K,
                     horizontal_k: float = HORIZONTAL_K,
                     vertical_k: float = VERTICAL_K) -> DataFrame:
    """One row per detector: k, groups, mean, threshold, flagged groups and their summed count."""
    rows = []
    for name, groups, column, k in (
            ("flood", flood_groups(keys), "distinctSourceCount", flood_k),
            ("horizontal_scan", horizontal_groups(keys), "distinctDestCount", horizontal_k),
            ("vertical_scan", vertical_groups(keys), "distinctDestPortCount", vertical_k)):
        stats = sigma_threshold(groups, column, k)
        threshold = stats.select("threshold").scalar()
        above = F.col(column).cast("double") > threshold
        rows.append(groups.agg(
            F.lit(name).alias("detector"),
            F.lit(float(k)).alias("k"),
            F.count(F.lit(1)).alias("groups"),
            F.avg(F.col(column).cast("double")).alias("mean"),
            F.first(threshold).alias("threshold"),
            F.count_if(F.coalesce(above, F.lit(False))).alias("flagged"),
            F.coalesce(F.sum(F.when(above, F.col(column))), F.lit(0)).cast("long")
            .alias("flagged_sum")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def detector_summary_within(keys: DataFrame, within: str, flood_k: float = FLOOD_K,
                            horizontal_k: float = HORIZONTAL_K, vertical_k: float = VERTICAL_K) -> DataFrame:
    """``detector_summary`` of the rows of each value of ``within``, which comes first.

    Every value has a row for each detector.  Where a detector has no group, the
    counts are 0 and mean and threshold are NULL.
    """
    parts = []
    for name, group, value, k in (("flood", [DST], SRC, flood_k),
                                  ("horizontal_scan", [SRC, DPORT], DST, horizontal_k),
                                  ("vertical_scan", [SRC, DST], DPORT, vertical_k)):
        sizes = keys.dropna(subset=group).groupBy(within, *group).agg(F.count_distinct(value).alias("size"))
        size = F.col("size").cast("double")
        stats = sizes.groupBy(within).agg(
            F.count(F.lit(1)).alias("groups"), F.avg(size).alias("mean"),
            (F.avg(size) + F.lit(float(k)) * F.stddev_samp(size)).alias("threshold"))
        above = sizes.join(stats.select(within, "threshold"), within).where(size > F.col("threshold")).groupBy(
            within).agg(F.count(F.lit(1)).alias("flagged"), F.sum("size").alias("flagged_sum"))
        parts.append(keys.select(within).distinct().join(stats, within, "left").join(above, within, "left").select(
            within, F.lit(name).alias("detector"), F.lit(float(k)).alias("k"),
            F.coalesce("groups", F.lit(0)).cast("long").alias("groups"), "mean", "threshold",
            F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
            F.coalesce("flagged_sum", F.lit(0)).cast("long").alias("flagged_sum")))
    return reduce(DataFrame.unionByName, parts)


def threshold_tradeoffs(labelled: DataFrame, label: str) -> DataFrame:
    """Hits, false alarms and misses of every detector at each possible group count.

    ``labelled`` holds flows with their actual class in ``label``.  A detector that cuts at
    a count flags all rows of the groups that reach it.  One row per detector and
    distinct group count: detector, cut, z (its distance from the mean in sample
    standard deviations; NULL if that is 0 or undefined), tp, fp, fn, precision,
    recall, f1 and is_best, which marks the highest f1 of a detector, on ties the
    highest cut.  Rows with a NULL in a group's key are in no group and never flagged.
    """
    parts = []
    for name, attack, keys, value in (("flood", "C1", [DST], SRC),
                                      ("horizontal_scan", "C2", [SRC, DPORT], DST),
                                      ("vertical_scan", "C3", [SRC, DST], DPORT)):
        hit = F.col(label).eqNullSafe(F.lit(attack))
        # Rows are counted per group and value first, so that no task holds a hot group.
        values = labelled.dropna(subset=keys).groupBy(*keys, value).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("hits"))
        groups = values.groupBy(*keys).agg(
            F.count(value).alias("cut"), F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))
        stats = sigma_threshold(groups, "cut", 0.0)
        every = labelled.agg(F.count_if(hit)).scalar()
        parts.append(groups.groupBy("cut").agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits")).select(
            F.lit(name).alias("detector"), "cut", "rows", "hits", every.alias("all_hits"),
            ((F.col("cut") - stats.select("mean").scalar())
             / F.nullif(stats.select("sd").scalar(), F.lit(0.0))).alias("z")))
    # One row per distinct count, so a detector's cuts are few however many flows there are.
    reached = Window.partitionBy("detector").orderBy(F.col("cut").desc())
    tp = F.sum("hits").over(reached)
    counted = reduce(DataFrame.unionByName, parts).select(
        "detector", "cut", "z", tp.alias("tp"), (F.sum("rows").over(reached) - tp).alias("fp"),
        (F.col("all_hits") - tp).alias("fn"))

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    best = Window.partitionBy("detector").orderBy(F.col("f1").desc(), F.col("cut").desc())
    return counted.withColumns({
        "precision": share(tp, tp + fp), "recall": share(tp, tp + fn),
        "f1": share(2 * tp, 2 * tp + fp + fn),
    }).withColumn("is_best", F.row_number().over(best) == 1)
