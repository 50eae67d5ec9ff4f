"""Per-flow model features: rates, ratios and 0/1 indicators, and the 39-column matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.functions import has_flag
from flowsight.functions.ports import SSH_PORT, WEB_PORTS, WELL_KNOWN_LIMIT
from flowsight.schemas import (
    BYTES, DPORT, DST, DURATION, FLAGS, IDENTITY, PACKETS, PROTOCOL, SPORT, SRC, START)

BASE_FEATURES = [DURATION, PACKETS, BYTES, PROTOCOL, DPORT, SPORT]

AGGREGATE_FEATURES = [
    "unique_dst_per_src", "unique_src_per_dst", "dst_port_diversity",
    "total_packets_from_src", "total_bytes_from_src", "total_packets_to_dst",
    "total_bytes_to_dst", "src_scan_reputation",
    "c3_dst_port_diversity", "c3_flow_count", "c3_successful_conns", "c3_failed_conns",
    "c3_port_diversity_ratio", "c3_failure_ratio",
    "c4_flows_from_src", "c4_long_flows_from_src", "c4_big_payload_flows_from_src",
    "c4_long_ratio_src", "c4_big_payload_ratio_src",
]

RATE_FEATURES = ["avg_packet_size", "packets_per_second", "bytes_per_second"]
RATIO_FEATURES = ["dst_per_src_ratio", "src_per_dst_ratio"]
FLAG_FEATURES = ["has_syn", "has_rst", "is_syn_only"]
PORT_FEATURES = ["is_well_known_port", "is_http_port", "is_ssh_port"]
PROTOCOL_FEATURES = ["is_tcp", "is_udp", "is_icmp"]

# The 39 model inputs in their fixed order.
FEATURES = (BASE_FEATURES + AGGREGATE_FEATURES + RATE_FEATURES + RATIO_FEATURES
            + FLAG_FEATURES + PORT_FEATURES + PROTOCOL_FEATURES)

# Output layout of the feature matrix: the flow identity (ports zero-filled
# like every base feature) followed by the other 37 features.
MATRIX_COLUMNS = IDENTITY + [f for f in FEATURES if f not in (SPORT, DPORT)]


def _num(c: str) -> Column:
    """A column as double with NULL taken as 0."""
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _per(num: Column, den: Column) -> Column:
    """num / (den + 1) in double; a zero denominator gives 0."""
    return F.coalesce(F.try_divide(num, den + F.lit(1.0)), F.lit(0.0))


def _flag01(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def rate_exprs() -> dict[str, Column]:
    return {
        "avg_packet_size": _per(_num(BYTES), _num(PACKETS)),
        "packets_per_second": _per(_num(PACKETS), _num(DURATION)) * F.lit(1000.0),
        "bytes_per_second": _per(_num(BYTES), _num(DURATION)) * F.lit(1000.0),
    }


def rate_features(flows: DataFrame) -> DataFrame:
    """Adds avg_packet_size, packets_per_second and bytes_per_second (NULL inputs as 0)."""
    return flows.withColumns(rate_exprs())


def ratio_exprs() -> dict[str, Column]:
    return {
        "dst_per_src_ratio": _per(_num("unique_dst_per_src"), _num("total_packets_from_src")),
        "src_per_dst_ratio": _per(_num("unique_src_per_dst"), _num("total_packets_to_dst")),
    }


def intensity_ratios(enriched: DataFrame) -> DataFrame:
    """Adds destinations per source packet and sources per destination packet."""
    return enriched.withColumns(ratio_exprs())


def flag_exprs() -> dict[str, Column]:
    syn, ack = has_flag(FLAGS, "S"), has_flag(FLAGS, "A")
    return {
        "has_syn": _flag01(syn),
        "has_rst": _flag01(has_flag(FLAGS, "R")),
        # SYN without ACK, so 'SR' qualifies too.
        "is_syn_only": _flag01(syn & ~ack),
    }


def flag_indicators(flows: DataFrame) -> DataFrame:
    """Adds 0/1 has_syn, has_rst and is_syn_only."""
    return flows.withColumns(flag_exprs())


def port_exprs() -> dict[str, Column]:
    # A missing port is taken as 0 first, so it counts as well-known.
    port = _num(DPORT)
    return {
        "is_well_known_port": _flag01(port < F.lit(float(WELL_KNOWN_LIMIT))),
        "is_http_port": _flag01(port.isin(*[float(p) for p in WEB_PORTS])),
        "is_ssh_port": _flag01(port == F.lit(float(SSH_PORT))),
    }


def port_indicators(flows: DataFrame) -> DataFrame:
    """Adds 0/1 is_well_known_port, is_http_port and is_ssh_port."""
    return flows.withColumns(port_exprs())


def protocol_exprs() -> dict[str, Column]:
    proto = F.col(PROTOCOL)
    return {
        "is_tcp": _flag01(F.coalesce(proto == 6, F.lit(False))),
        "is_udp": _flag01(F.coalesce(proto == 17, F.lit(False))),
        "is_icmp": _flag01(F.coalesce(proto == 1, F.lit(False))),
    }


def protocol_indicators(flows: DataFrame) -> DataFrame:
    """Adds 0/1 is_tcp, is_udp and is_icmp (ICMPv6 is none of them)."""
    return flows.withColumns(protocol_exprs())


def feature_matrix(enriched: DataFrame, extra: list[str] = ()) -> DataFrame:
    """The flow identity and the 39 features as doubles, then the ``extra`` columns unchanged.

    Base and aggregate values that are missing become 0 before anything is
    derived from them.  A statistic absent from the input is taken as 0, as
    the feature list is fixed.
    """
    filled = {c: (_num(c) if c in enriched.columns else F.lit(0.0))
              for c in BASE_FEATURES + AGGREGATE_FEATURES}
    df = enriched.select(
        F.col(START), F.col(SRC), F.col(DST), F.col(FLAGS),
        *[expr.alias(c) for c, expr in filled.items()],
        *[F.col(c) for c in extra])
    df = df.withColumns({**rate_exprs(), **ratio_exprs()})
    df = df.withColumns({**flag_exprs(), **port_exprs(), **protocol_exprs()})
    df = df.withColumns({c: F.col(c).cast("double")
                         for c in FLAG_FEATURES + PORT_FEATURES + PROTOCOL_FEATURES})
    return df.select(*MATRIX_COLUMNS, *extra)
