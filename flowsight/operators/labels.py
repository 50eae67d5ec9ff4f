"""Ground truth: joining labels to flows, repairing them, encoding classes, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.functions.classes import binary_label, class_code, class_name
from flowsight.operators.detectors import mark_members
from flowsight.operators.stats import scan_pairs
from flowsight.schemas import (
    BYTES, DST, DURATION, FLAGS, FLOW_COLUMNS, IDENTITY, LABEL, PACKETS, PROTOCOL, SRC)

PROBE_BYTES = 44


def join_labels(labels: DataFrame, flows: DataFrame) -> DataFrame:
    """Inner join of labels and flows on the five identity columns, NULL equal to NULL.

    ICMP flows have no ports and still match.  Repeated keys multiply rows,
    so a flow matching two label rows appears twice.  Result: the 11 flow
    columns and Attack_Type_enc.
    """
    lab = labels.select(*[F.col(c).alias(f"__l_{c}") for c in IDENTITY], F.col(LABEL))
    cond = [F.col(c).eqNullSafe(F.col(f"__l_{c}")) for c in IDENTITY]
    return flows.select(*FLOW_COLUMNS).join(lab, cond, "inner").select(*FLOW_COLUMNS, LABEL)


def syn_probe_condition():
    """A lone bare SYN: 0 ms, 1 packet, 44 bytes, TCP and flags exactly 'S'."""
    return F.coalesce(
        (F.col(DURATION) == 0) & (F.col(PACKETS) == 1) & (F.col(BYTES) == PROBE_BYTES)
        & (F.col(PROTOCOL) == 6) & (F.col(FLAGS) == F.lit("S")), F.lit(False))


def syn_probe(flows: DataFrame) -> DataFrame:
    """Flows that look like a single bare SYN probe (flag match is case-sensitive)."""
    return flows.where(syn_probe_condition())


def relabel_vertical_scans(labeled: DataFrame, min_ports: int = 50,
                           min_flows: int = 50) -> DataFrame:
    """Sets the label to 'C3' on SYN probes of heavy port-scanning address pairs.

    Pairs are computed over the labelled rows themselves; other labels,
    including existing C3 labels, stay as they are.  The original label is
    kept in ``label_before``.
    """
    pairs = scan_pairs(labeled, min_ports, min_flows)
    marked = mark_members(labeled, pairs, [SRC, DST], "__scan_pair")
    return marked.withColumns({
        "label_before": F.col(LABEL),
        LABEL: F.when(F.col("__scan_pair") & syn_probe_condition(), F.lit("C3"))
        .otherwise(F.col(LABEL)),
    }).drop("__scan_pair")


def encode_labels(df: DataFrame, column: str = LABEL) -> DataFrame:
    """Adds ``label_code`` 0..8 for the exact class names; other text gives NULL."""
    return df.withColumn("label_code", class_code(column))


def decode_labels(df: DataFrame, code: str = "code") -> DataFrame:
    """Adds ``class`` (name, or 'Unknown' outside the map) and ``Binary_Label``."""
    return df.withColumn("class", class_name(code)).withColumn(
        "Binary_Label", binary_label("class"))


def class_distribution(df: DataFrame, column: str = LABEL) -> DataFrame:
    """Rows per class text, most frequent first: ``class``, ``n``, ``rank``.

    Ties rank by class text; the ranking window runs over one row per
    distinct class, so it stays small.
    """
    counts = df.groupBy(F.col(column).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("class").asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def preview_flows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by flow identity (NULL ports first) with a 1-based ``rank``.

    ``orderBy`` + ``limit`` plans as a per-task top-n merged once, so only
    ``n`` rows per task move.
    """
    order = [F.col(c).asc_nulls_first() for c in IDENTITY]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *df.columns)


def dataset_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``dataset``, ``n_rows`` and ``n_columns``."""
    rows = [df.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("n_rows"),
                   F.lit(len(df.columns)).cast("int").alias("n_columns"))
            for name, df in tables.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
