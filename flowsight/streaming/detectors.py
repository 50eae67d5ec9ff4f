"""Flood and scan detectors on a stream of flow keys, summed up per window while it runs.

The detectors count distinct partners, so a window needs each combination of
addresses and destination port only once.  A streaming deduplication lets every
combination through when it is first seen, and forgets a window once the
watermark has passed its end.  Each micro-batch adds its new combinations to the
window's folder and writes new figures for the windows that it changed.  New
combinations are stored as they come first, and then brought together by window, so
that a window gets few files however many tasks deduplicate.

All are written by appending.  A batch that runs again after a failure adds rows
that are there already, which changes neither distinct counts nor the latest figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.operators.detectors import detector_summary_within
from flowsight.schemas import DPORT, DST, SRC, START

WINDOW_START = "windowStartMilliseconds"
_PARTNERS = f"{SRC} string, {DST} string, {DPORT} int, {WINDOW_START} long, batch long"
_FIGURES = (f"{WINDOW_START} long, detector string, k double, groups long, mean double, threshold double, "
            "flagged long, flagged_sum long, batch long")


def start_detector_summary(keys: DataFrame, output_dir: str, checkpoint_dir: str, lateness: str = "1 hour",
                           window_s: int = 600, trigger: dict | None = None):
    """Starts the query; ``latest_summary`` reads its figures at any time, those of open windows too.

    Rows of a window that ended more than ``lateness`` before the latest event time
    are dropped.  A stopped query goes on from ``checkpoint_dir``.
    """
    window = F.window("__event_time", f"{window_s} seconds")
    fresh = (keys.withColumn("__event_time", F.timestamp_millis(F.col(START))).withWatermark("__event_time", lateness)
             .select(window.alias("w"), SRC, DST, DPORT).dropDuplicates(["w", SRC, DST, DPORT])
             .select(SRC, DST, DPORT, F.unix_millis("w.start").alias(WINDOW_START)))

    # Unlike the session of a micro-batch, this one fits the number of tasks to the data.
    spark = keys.sparkSession

    def add(rows: DataFrame, batch: int) -> None:
        folder, arrived = f"{output_dir}/partners", f"{output_dir}/arrived/{batch}"
        rows.write.mode("append").parquet(arrived)
        new = spark.read.schema(rows.schema).parquet(arrived)
        new.hint("rebalance", WINDOW_START).withColumn("batch", F.lit(batch)).write.partitionBy(
            WINDOW_START, "batch").mode("append").parquet(folder)
        seen = spark.read.schema(_PARTNERS).parquet(folder)
        changed = new.select(WINDOW_START).distinct()
        figures = detector_summary_within(seen.join(changed, WINDOW_START, "left_semi"), WINDOW_START)
        figures.withColumn("batch", F.lit(batch).cast("long")).coalesce(1).write.mode("append").parquet(
            f"{output_dir}/figures")

    writer = fresh.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir).outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest figures of every window: three rows each, one per detector."""
    figures = spark.read.schema(_FIGURES).parquet(f"{output_dir}/figures")
    values = F.struct("k", "groups", "mean", "threshold", "flagged", "flagged_sum")
    return figures.groupBy(WINDOW_START, "detector").agg(F.max_by(values, "batch").alias("v")).select(
        WINDOW_START, "detector", "v.*")
