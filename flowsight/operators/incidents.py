"""Attack flows grouped into incidents: a short list of attacks instead of thousands of flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.operators.graph import connected_components
from flowsight.schemas import BYTES, DPORT, DST, END, PACKETS, SRC, START
from flowsight.session import saved

GAP_MS = 1_000_000


def _runs(cells: DataFrame, address: str, gap_ms: int) -> DataFrame:
    """The run that each (class, address, slot) is in: slots that follow each other without a gap.

    Flows of one slot start less than a gap apart, so only the first and last start of
    a slot matter, and an address has few slots however many flows it has.
    """
    slots = cells.groupBy("attack_class", address, "slot").agg(
        F.min("first_start").alias("first"), F.max("last_start").alias("last"))
    order = Window.partitionBy("attack_class", address).orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap_ms, F.lit(True))
    run = F.last(F.when(F.col("begins"), F.col("slot")), ignorenulls=True).over(order)
    return slots.withColumn("begins", begins).select(
        "attack_class", address, "slot",
        F.struct("attack_class", F.lit(address).alias("side"), F.col(address).alias("address"),
                 run.alias("run")).alias(f"{address}_run"))


def attack_incidents(labelled: DataFrame, label: str, gap_ms: int = GAP_MS) -> DataFrame:
    """One row per incident among the flows whose class in ``label`` is an attack.

    Two flows belong together if they have the same class, share their source or their
    destination and start at most ``gap_ms`` apart; an incident is all that such links
    connect.  Returns attack_class, first_start, last_end, n_flows (repeated rows
    counted), n_sources, n_destinations, n_ports (NULL is none), packets and bytes.
    Flows labelled 'Normal' or NULL are left out.  Addresses must not be NULL.

    Flows are first summed per addresses, port and slot of time.  From there on a
    busy host costs no more than the slots and partners that it has.
    """
    cells = saved(
        labelled.filter(F.col(label) != "Normal")
        .groupBy(F.col(label).alias("attack_class"), SRC, DST, DPORT, F.floor(F.col(START) / gap_ms).alias("slot"))
        .agg(F.min(START).alias("first_start"), F.max(START).alias("last_start"), F.max(END).alias("last_end"),
             F.count(F.lit(1)).alias("n_flows"), F.sum(PACKETS).alias("packets"), F.sum(BYTES).alias("bytes")))
    sources, targets = _runs(cells, SRC, gap_ms), _runs(cells, DST, gap_ms)
    # A flow links its source's run to its destination's run.
    links = (cells.select("attack_class", SRC, DST, "slot").distinct()
             .join(sources, ["attack_class", SRC, "slot"]).join(targets, ["attack_class", DST, "slot"]))
    groups = connected_components(links, f"{SRC}_run", f"{DST}_run")
    incident = sources.join(groups, F.col(f"{SRC}_run") == F.col("node")).select(
        "attack_class", SRC, "slot", "component")
    return (cells.join(incident, ["attack_class", SRC, "slot"]).groupBy("component").agg(
        F.first("attack_class").alias("attack_class"), F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"), F.sum("n_flows").alias("n_flows"),
        F.count_distinct(SRC).alias("n_sources"), F.count_distinct(DST).alias("n_destinations"),
        F.count_distinct(DPORT).alias("n_ports"), F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes"))
        .drop("component"))
