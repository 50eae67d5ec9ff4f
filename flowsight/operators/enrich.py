"""Attach whole-input host, pair and service statistics to every flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.operators.joins import join_statistics
from flowsight.operators.stats import (
    connection_flags, destination_stats, host_keys, pair_stats, service_flags, with_host_ints)
from flowsight.schemas import BYTES, DPORT, FLOW_COLUMNS, PACKETS

HELPER_COLUMNS = [
    "src_ip_int", "dst_ip_int", "has_syn", "has_ack", "is_successful_connection",
    "is_failed_connection", "is_c4_candidate", "is_long_flow", "is_big_payload",
]

STAT_COLUMNS = [
    "unique_src_per_dst", "total_packets_to_dst", "total_bytes_to_dst",
    "unique_dst_per_src", "dst_port_diversity", "total_packets_from_src", "total_bytes_from_src",
    "src_scan_reputation",
    "c3_dst_port_diversity", "c3_flow_count", "c3_successful_conns", "c3_failed_conns",
    "c3_port_diversity_ratio", "c3_failure_ratio",
    "c4_flows_from_src", "c4_long_flows_from_src", "c4_big_payload_flows_from_src",
    "c4_long_ratio_src", "c4_big_payload_ratio_src",
]

ENRICHED_COLUMNS = FLOW_COLUMNS + HELPER_COLUMNS + STAT_COLUMNS

_PAIR_DEFAULTS = ["c3_dst_port_diversity", "c3_flow_count", "c3_successful_conns",
                  "c3_failed_conns", "c3_port_diversity_ratio", "c3_failure_ratio"]
_SERVICE_DEFAULTS = ["c4_flows_from_src", "c4_long_flows_from_src",
                     "c4_big_payload_flows_from_src", "c4_long_ratio_src",
                     "c4_big_payload_ratio_src"]


def enrich_flows(flows: DataFrame, host_key: str = "int", keep: list[str] = ()) -> DataFrame:
    """Every flow with helper flags and the statistics of its hosts and host pair.

    Keeps every row and the 11 flow columns unchanged.  Statistics come from
    the whole input: by destination host, by source host (merged with the
    service-port counts into one aggregation, saving a join) and by host
    pair.  A flow whose host has no statistics (possible only when a key is
    NULL) gets 1 for distinct counts, its own packets and bytes for totals
    and 0 for pair and service columns.  Columns named in ``keep`` ride
    along unchanged after the enriched columns.

    The three joins deal the flows by destination, source and pair; a host or
    pair with very many flows is spread over all tasks.
    """
    src, dst = host_keys(host_key)
    base = service_flags(connection_flags(with_host_ints(flows.select(*FLOW_COLUMNS, *keep))))

    by_dst = destination_stats(base, host_key, size="__flows")
    by_src = (base.groupBy(src).agg(
        F.count_distinct(dst).alias("unique_dst_per_src"),
        F.count_distinct(DPORT).alias("dst_port_diversity"),
        F.coalesce(F.sum(PACKETS), F.lit(0)).cast("long").alias("total_packets_from_src"),
        F.coalesce(F.sum(BYTES), F.lit(0)).cast("long").alias("total_bytes_from_src"),
        F.count_if("is_c4_candidate").alias("c4_flows_from_src"),
        F.count_if(F.col("is_c4_candidate") & F.col("is_long_flow")).alias("c4_long_flows_from_src"),
        F.count_if(F.col("is_c4_candidate") & F.col("is_big_payload"))
        .alias("c4_big_payload_flows_from_src"),
        F.count(F.lit(1)).alias("__flows")))
    by_src = service_counts_ratios(by_src)
    by_pair = pair_stats(base, host_key)

    out = join_statistics(base, by_dst, [dst], "__flows")
    out = join_statistics(out, by_src, [src], "__flows")
    out = join_statistics(out, by_pair, [src, dst], "c3_flow_count")
    out = out.withColumns({
        "unique_src_per_dst": F.coalesce("unique_src_per_dst", F.lit(1).cast("long")),
        "total_packets_to_dst": F.coalesce("total_packets_to_dst", F.col(PACKETS)),
        "total_bytes_to_dst": F.coalesce("total_bytes_to_dst", F.col(BYTES)),
        "unique_dst_per_src": F.coalesce("unique_dst_per_src", F.lit(1).cast("long")),
        "dst_port_diversity": F.coalesce("dst_port_diversity", F.lit(1).cast("long")),
        "total_packets_from_src": F.coalesce("total_packets_from_src", F.col(PACKETS)),
        "total_bytes_from_src": F.coalesce("total_bytes_from_src", F.col(BYTES)),
    })
    out = out.withColumn("src_scan_reputation",
                         F.col("unique_dst_per_src") * F.col("dst_port_diversity"))
    out = out.fillna(0, subset=_PAIR_DEFAULTS + _SERVICE_DEFAULTS)
    return out.select(*ENRICHED_COLUMNS, *keep)


def service_counts_ratios(df: DataFrame) -> DataFrame:
    """Adds the two service ratios to rows holding the three service counts."""
    flows = F.col("c4_flows_from_src").cast("double") + F.lit(1.0)
    return df.withColumns({
        "c4_long_ratio_src": F.col("c4_long_flows_from_src").cast("double") / flows,
        "c4_big_payload_ratio_src": F.col("c4_big_payload_flows_from_src").cast("double") / flows,
    })


__all__ = ["enrich_flows", "ENRICHED_COLUMNS", "HELPER_COLUMNS", "STAT_COLUMNS",
           "service_counts_ratios"]
