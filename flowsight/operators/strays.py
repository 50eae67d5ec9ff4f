"""Ground-truth rows that match no flow, and the flows they mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.functions.addresses import same_address_text
from flowsight.schemas import DPORT, DST, IDENTITY, LABEL, SPORT, SRC, START


def recover_stray_labels(labels: DataFrame, flows: DataFrame, tolerance_ms: int = 500) -> DataFrame:
    """Every label without a flow of its identity, with the flow it probably means.

    That is the flow with the same ports and addresses, however an IPv6 address is
    spelled, that starts closest to the label's time and at most ``tolerance_ms`` away.
    Ties go to the earlier start, then the lowest source and destination text.
    Adds offset_ms (flow start minus label start), flow_source and flow_destination, which are
    NULL without such a flow.  Repeated labels are kept.
    """
    known = flows.select(*[F.col(c).alias(f"__f_{c}") for c in IDENTITY]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"__f_{c}")) for c in IDENTITY]
    strays = labels.select(*IDENTITY, LABEL).join(known, same, "left_anti")

    # Times within the tolerance fall into the same or the next slot, so the join has equal keys.
    width = max(1, 2 * tolerance_ms)

    def slot(time: Column) -> Column:
        return F.floor(time / F.lit(width))

    wanted = (strays.select(*IDENTITY).distinct()
              .withColumns({"__src": same_address_text(SRC), "__dst": same_address_text(DST)})
              .withColumn("__slot", F.explode(F.array_distinct(F.array(
                  slot(F.col(START) - tolerance_ms), slot(F.col(START) + tolerance_ms))))))
    offered = known.withColumns({
        "__f_src": same_address_text(f"__f_{SRC}"), "__f_dst": same_address_text(f"__f_{DST}"),
        "__f_slot": slot(F.col(f"__f_{START}"))})
    offset = F.col(f"__f_{START}") - F.col(START)
    pairs = wanted.join(offered, [
        F.col("__slot") == F.col("__f_slot"), F.col("__src") == F.col("__f_src"), F.col("__dst") == F.col("__f_dst"),
        F.col(SPORT).eqNullSafe(F.col(f"__f_{SPORT}")), F.col(DPORT).eqNullSafe(F.col(f"__f_{DPORT}")),
        F.abs(offset) <= tolerance_ms])
    closest = pairs.groupBy(*IDENTITY).agg(F.min(F.struct(
        F.abs(offset).alias("away"), offset.alias("offset_ms"), F.col(f"__f_{SRC}").alias("flow_source"),
        F.col(f"__f_{DST}").alias("flow_destination"))).alias("__flow")).select(
        *[F.col(c).alias(f"__f_{c}") for c in IDENTITY], "__flow")
    return strays.join(closest, same, "left").select(
        *IDENTITY, LABEL, *[F.col("__flow")[c].alias(c) for c in ("offset_ms", "flow_source", "flow_destination")])


def recovered_labels(strays: DataFrame) -> DataFrame:
    """The strays whose flow was found, as a label table that joins with the flows."""
    return strays.where(F.col("offset_ms").isNotNull()).select(
        (F.col(START) + F.col("offset_ms")).alias(START), F.col("flow_source").alias(SRC),
        F.col("flow_destination").alias(DST), SPORT, DPORT, LABEL)
