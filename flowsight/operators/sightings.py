"""One row per flow where several sensors saw the same traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.operators.assembly import conversation_key
from flowsight.schemas import FLOW_COLUMNS, PACKETS, START

SAME_FLOW_MS = 1_000


def merge_sightings(flows: DataFrame, same_flow_ms: int = SAME_FLOW_MS) -> DataFrame:
    """The flows of a site from the flows of its sensors, which ``sensor`` names.

    In a conversation, a row that starts at most ``same_flow_ms`` after the one before it
    is another sight of the same flow.  Each flow is described by its sight with the most
    packets, on ties the one that starts first, then that of the lowest sensor name.
    ``sensor`` says whose it is and ``sights`` how many there were.

    A sensor's flows of one conversation start more than the active or idle timeout apart, so
    a conversation has few rows here however many packets it has, and one task can order them.
    """
    ends = ["end_a_address", "end_a_port", "end_b_address", "end_b_port"]
    in_order = Window.partitionBy(*ends).orderBy(START)
    begins = F.coalesce(F.col(START) - F.lag(START).over(in_order) > same_flow_ms, F.lit(True))
    numbered = (conversation_key(flows.select("sensor", *FLOW_COLUMNS)).withColumn("begins", begins.cast("int"))
                .withColumn("flow", F.sum("begins").over(in_order)))
    best = F.min_by(F.struct(*FLOW_COLUMNS, "sensor"), F.struct(-F.col(PACKETS), F.col(START), F.col("sensor")))
    return numbered.groupBy(*ends, "flow").agg(best.alias("best"), F.count(F.lit(1)).alias("sights")).select(
        "best.*", "sights")
