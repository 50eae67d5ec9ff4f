"""Whole-input host, host-pair and service statistics over flow tables.

Every statistic covers the whole input with no time window, and distinct
counts are exact.  Spark plans a ``count_distinct`` as a two-level hash
aggregation (first by group and value, then by group), so a host that holds a
large share of all flows is spread over many tasks before its final count.

Hosts are the integer form of the address by default (``host_key="int"``),
which merges every IPv6 or malformed address into host 0; with
``host_key="address"`` hosts are the address texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.functions import SERVICE_PORTS, has_flag, ip_to_int
from flowsight.schemas import BYTES, DPORT, DST, DURATION, FLAGS, PACKETS, SRC

LONG_FLOW_MS = 10_000


def host_keys(host_key: str) -> tuple[str, str]:
    """Names of the source and destination host columns for a host mode."""
    if host_key == "int":
        return "src_ip_int", "dst_ip_int"
    if host_key == "address":
        return SRC, DST
    raise ValueError(f"host_key must be 'int' or 'address', not {host_key!r}")


def with_host_ints(flows: DataFrame) -> DataFrame:
    """Adds ``src_ip_int`` and ``dst_ip_int`` unless they are present."""
    missing = {}
    if "src_ip_int" not in flows.columns:
        missing["src_ip_int"] = ip_to_int(SRC)
    if "dst_ip_int" not in flows.columns:
        missing["dst_ip_int"] = ip_to_int(DST)
    return flows.withColumns(missing) if missing else flows


def _total(col: str) -> Column:
    # An all-NULL group sums to 0, as the flow exporter's totals never miss.
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def _ratio(num: Column, den: Column) -> Column:
    return (num.cast("double") / (den.cast("double") + F.lit(1.0))).cast("double")


def _keyed(flows: DataFrame, host_key: str) -> DataFrame:
    return with_host_ints(flows) if host_key == "int" else flows


def destination_stats(flows: DataFrame, host_key: str = "int", size: str | None = None) -> DataFrame:
    """Per destination host: distinct sources, total packets and bytes received; ``size`` may name a count of flows."""
    src, dst = host_keys(host_key)
    return (_keyed(flows, host_key).groupBy(dst).agg(
        F.count_distinct(src).alias("unique_src_per_dst"),
        _total(PACKETS).alias("total_packets_to_dst"),
        _total(BYTES).alias("total_bytes_to_dst"),
        *([F.count(F.lit(1)).alias(size)] if size else [])))


def source_stats(flows: DataFrame, host_key: str = "int") -> DataFrame:
    """Per source host: distinct destinations and ports, totals sent, scan reputation."""
    src, dst = host_keys(host_key)
    return (_keyed(flows, host_key).groupBy(src).agg(
        F.count_distinct(dst).alias("unique_dst_per_src"),
        F.count_distinct(DPORT).alias("dst_port_diversity"),
        _total(PACKETS).alias("total_packets_from_src"),
        _total(BYTES).alias("total_bytes_from_src"))
        .withColumn("src_scan_reputation",
                    F.col("unique_dst_per_src") * F.col("dst_port_diversity")))


def connection_flags(flows: DataFrame) -> DataFrame:
    """Adds has_syn, has_ack, is_successful_connection and is_failed_connection."""
    syn, ack = has_flag(FLAGS, "S"), has_flag(FLAGS, "A")
    return flows.withColumns({
        "has_syn": syn, "has_ack": ack,
        "is_successful_connection": syn & ack,
        "is_failed_connection": syn & ~ack,
    })


def pair_stats(flows: DataFrame, host_key: str = "int") -> DataFrame:
    """Per (source, destination) host pair: port diversity, flows, connection outcomes."""
    src, dst = host_keys(host_key)
    df = _keyed(flows, host_key)
    if "is_successful_connection" not in df.columns:
        df = connection_flags(df)
    return (df.groupBy(src, dst).agg(
        F.count_distinct(DPORT).alias("c3_dst_port_diversity"),
        F.count(F.lit(1)).alias("c3_flow_count"),
        F.count_if("is_successful_connection").alias("c3_successful_conns"),
        F.count_if("is_failed_connection").alias("c3_failed_conns"))
        .withColumns({
            "c3_port_diversity_ratio": _ratio(F.col("c3_dst_port_diversity"), F.col("c3_flow_count")),
            "c3_failure_ratio": _ratio(F.col("c3_failed_conns"), F.col("c3_successful_conns")),
        }))


# --------------------------------------------------------------------------
# Quantiles


def _log_bucket(v: Column) -> Column:
    """A monotone bucket of a long value, at most 2 * 64 * 1024 + 1 buckets.

    Buckets are about 0.07% of the value wide, so a bucket holds few distinct
    integers unless the values are huge, and the histogram of buckets is
    small whatever the row count.
    """
    mag = F.floor(F.log2(F.abs(v.cast("double")) + F.lit(1.0)) * F.lit(1024.0)).cast("long")
    return F.when(v < 0, -mag - F.lit(1)).otherwise(mag)


def exact_quantile(df: DataFrame, column: str, q: float) -> DataFrame:
    """One row ``q_value``: the q quantile of a long column with linear interpolation.

    For sorted values x0..x(n-1) and p = q (n - 1) it is
    x(floor p) + (p - floor p) (x(floor p + 1) - x(floor p)); NULLs are
    skipped.  It runs as two small histograms instead of one sort or one
    task holding every distinct value: counts per monotone bucket locate the
    buckets of the two order statistics, and only the values of those
    buckets are counted exactly.
    """
    values = df.select(F.col(column).cast("long").alias("v")).where(F.col("v").isNotNull())
    hist = values.groupBy(_log_bucket(F.col("v")).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    # The histogram has a fixed upper bound on its rows, so one ordered
    # window over it is safe.
    whole = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        "b", "n",
        F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("total"))
    pos = F.lit(q) * (F.col("total") - F.lit(1)).cast("double")
    hist = hist.withColumns({"lo": F.floor(pos).cast("long")}).withColumns({
        "hi": F.least(F.col("lo") + F.lit(1), F.col("total") - F.lit(1)),
        "frac": pos - F.col("lo").cast("double"),
    })

    def holds(rank: str) -> Column:
        return (F.col("before") <= F.col(rank)) & (F.col(rank) < F.col("before") + F.col("n"))

    targets = hist.where(holds("lo") | holds("hi")).select("b", "before", "lo", "hi", "frac")
    exact = (values.withColumn("b", _log_bucket(F.col("v")))
             .join(F.broadcast(targets), "b")
             .groupBy("b", "before", "lo", "hi", "frac", "v").agg(F.count(F.lit(1)).alias("m")))
    in_bucket = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    exact = exact.withColumn(
        "start", F.col("before") + F.coalesce(F.sum("m").over(in_bucket), F.lit(0)))

    def at(rank: str) -> Column:
        hit = (F.col("start") <= F.col(rank)) & (F.col(rank) < F.col("start") + F.col("m"))
        return F.max(F.when(hit, F.col("v")))

    picked = exact.agg(at("lo").alias("x_lo"), at("hi").alias("x_hi"), F.max("frac").alias("frac"))
    return picked.select(
        (F.col("x_lo").cast("double")
         + F.col("frac") * (F.col("x_hi") - F.col("x_lo")).cast("double")).alias("q_value"))


def payload_quantile(flows: DataFrame, q: float = 0.75) -> DataFrame:
    """One row ``q75``: exact quantile of flow byte counts over all flows."""
    return exact_quantile(flows, BYTES, q).select(F.col("q_value").alias("q75"))


def payload_quantile_approx(flows: DataFrame, q: float = 0.75,
                            accuracy: int = 10_000) -> DataFrame:
    """One row ``q75``: a byte count whose rank is within n / accuracy of q n.

    Uses Spark's mergeable quantile sketch, one small summary per task, for
    inputs where even the exact two-pass histogram is too costly.
    """
    return flows.agg(
        F.percentile_approx(F.col(BYTES), F.lit(q), F.lit(accuracy)).cast("double").alias("q75"))


# --------------------------------------------------------------------------
# Service-port abuse


def service_flags(flows: DataFrame, big_payload_cut: Column | None = None,
                  long_ms: int = LONG_FLOW_MS) -> DataFrame:
    """Adds is_c4_candidate, is_long_flow and is_big_payload (never NULL).

    The big-payload cut defaults to the exact 0.75 quantile of byte counts of
    the same table, evaluated once as a scalar subquery.
    """
    cut = big_payload_cut if big_payload_cut is not None else payload_quantile(flows).scalar()
    return flows.withColumns({
        "is_c4_candidate": F.coalesce(F.col(DPORT).isin(*SERVICE_PORTS), F.lit(False)),
        "is_long_flow": F.coalesce(F.col(DURATION) > F.lit(long_ms), F.lit(False)),
        "is_big_payload": F.coalesce(F.col(BYTES).cast("double") > cut, F.lit(False)),
    })


def service_stats(flows: DataFrame, host_key: str = "int",
                  big_payload_cut: Column | None = None) -> DataFrame:
    """Per source host with service-port flows: counts and ratios of long and big ones.

    The big-payload cut is taken over all flows, before the port filter.
    """
    src, _ = host_keys(host_key)
    df = service_flags(_keyed(flows, host_key), big_payload_cut)
    return service_counts(df.where("is_c4_candidate").groupBy(src), candidates_only=True)


def service_counts(grouped, candidates_only: bool = False) -> DataFrame:
    """The five service columns over grouped rows that carry the service flags."""
    cand = F.lit(True) if candidates_only else F.col("is_c4_candidate")
    out = grouped.agg(
        F.count_if(cand).alias("c4_flows_from_src"),
        F.count_if(cand & F.col("is_long_flow")).alias("c4_long_flows_from_src"),
        F.count_if(cand & F.col("is_big_payload")).alias("c4_big_payload_flows_from_src"))
    return out.withColumns({
        "c4_long_ratio_src": _ratio(F.col("c4_long_flows_from_src"), F.col("c4_flows_from_src")),
        "c4_big_payload_ratio_src": _ratio(F.col("c4_big_payload_flows_from_src"),
                                           F.col("c4_flows_from_src")),
    })


# --------------------------------------------------------------------------
# Scan pairs and detector building blocks


def scan_pairs(flows: DataFrame, min_ports: int = 50, min_flows: int = 50) -> DataFrame:
    """(source, destination) address pairs with many distinct ports and many flows."""
    return (flows.groupBy(SRC, DST).agg(
        F.count_distinct(DPORT).alias("unique_ports"),
        F.count(F.lit(1)).alias("total_flows"))
        .where((F.col("unique_ports") >= min_ports) & (F.col("total_flows") >= min_flows)))


def distinct_by(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Distinct non-NULL ``value`` count per key group; groups with a NULL key are dropped."""
    return df.dropna(subset=keys).groupBy(*keys).agg(F.count_distinct(value).alias(name))


def sigma_threshold(counts: DataFrame, column: str, k: float) -> DataFrame:
    """One row over groups: ``groups``, ``mean``, ``sd`` (sample) and ``threshold`` = mean + k sd.

    With one group the sample deviation and so the threshold are NULL.
    """
    return counts.agg(
        F.count(F.lit(1)).alias("groups"),
        F.avg(F.col(column).cast("double")).alias("mean"),
        F.stddev_samp(F.col(column).cast("double")).alias("sd")).withColumn(
        "threshold", F.col("mean") + F.lit(float(k)) * F.col("sd"))
