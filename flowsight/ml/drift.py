"""How far the features of new traffic have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.session import saved


def feature_drift(old: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: the largest distance between both sides' distributions, and both medians.

    ``drift`` is the Kolmogorov-Smirnov distance: the largest difference, over all values,
    between the shares of rows that are at most that value.  It is 0 for equal distributions
    and 1 if they don't overlap.  Everything is exact.  NULL values do not count.  A side
    without values has a NULL median, and then ``drift`` is NULL too.

    Rows are counted per feature and value first.  These counts are put in order over all
    tasks, each of which holds one range of values, and the ranges' sums link the tasks.
    """
    def values(side: DataFrame, is_old: int) -> DataFrame:
        each = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        return side.select(F.inline(each), F.lit(is_old).alias("is_old")).where(F.col("value").isNotNull())

    counts = values(old, 1).unionAll(values(new, 0)).groupBy("feature", "value").agg(
        F.sum("is_old").alias("old"), F.sum(1 - F.col("is_old")).alias("new"))
    # Stored, because the ranges must be the same for their sums and for their rows.
    counts = saved(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))

    # At most one row per task and feature.
    parts = counts.groupBy("feature", "part").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("feature", "part", *[
        column for side in ("old", "new") for column in (
            F.coalesce(F.sum(side).over(earlier), F.lit(0)).alias(f"{side}_before"),
            F.sum(side).over(whole).alias(f"{side}_rows"))])

    inside = Window.partitionBy("feature", "part").orderBy("value")
    ranked = counts.join(F.broadcast(parts), ["feature", "part"]).withColumns({
        f"{side}_upto": F.col(f"{side}_before") + F.sum(side).over(inside) for side in ("old", "new")})

    def median(side: str) -> Column:
        rows, upto = F.col(f"{side}_rows"), F.col(f"{side}_upto")
        at = lambda place: F.min(F.when((rows > 0) & (upto >= place), F.col("value")))
        return (at(F.floor((rows + 1) / 2)) + at(F.floor(rows / 2) + 1)) / 2

    def share(side: str) -> Column:
        return F.col(f"{side}_upto") / F.nullif(F.col(f"{side}_rows"), F.lit(0))

    found = ranked.groupBy("feature").agg(
        F.max(F.abs(share("old") - share("new"))).alias("drift"),
        median("old").alias("old_median"), median("new").alias("new_median"))
    named = old.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    return named.join(found, "feature", "left")
