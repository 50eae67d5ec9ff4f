"""Hosts that UDP services flood with replies to requests that somebody else forged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.functions.addresses import short_address
from flowsight.functions.ports import SERVICE_PORTS
from flowsight.schemas import BYTES, DPORT, DST, PROTOCOL, SPORT, SRC

UDP = 17
ANSWER_MS = 1_000_000


def amplification_victims(packets: DataFrame, ports: tuple[int, ...] = SERVICE_PORTS,
                          answer_ms: int = ANSWER_MS) -> DataFrame:
    """UDP replies per receiving host and service port, and how many of them nobody asked for.

    A reply is a UDP packet from one of the service ``ports``.  It was asked for if a packet
    went the opposite way, between the same addresses and ports, at the same time or up to
    ``answer_ms`` before.  One request covers all its later replies within that time.
    Spellings of one IPv6 address are one host, and NULL ports equal each other.
    ``request_bytes`` counts all that the host sent to that port, wherever it went.

    Packets are first summed up per conversation and millisecond, so a flood shrinks
    before it is shuffled.  Time is cut into pieces of ``answer_ms``, and a request is
    also shown to the piece after its own.  So no task needs more of a conversation than
    one piece, however long it lasts.
    """
    udp = packets.where(F.col(PROTOCOL) == UDP).where(F.col(SPORT).isin(*ports) | F.col(DPORT).isin(*ports))
    udp = udp.select("ts_ms", SPORT, DPORT, BYTES, short_address(SRC).alias(SRC), short_address(DST).alias(DST))

    def seen_by(host: str, host_port: str, server: str, port: str, is_reply: bool) -> Column:
        return F.struct(F.col(host).alias("host"), F.coalesce(host_port, F.lit(-1)).alias("host_port"),
                        F.col(server).alias("server"), F.col(port).alias("service_port"),
                        F.lit(is_reply).alias("is_reply"))

    # A packet between two service ports is a reply to one host and a request of the other.
    roles = F.array(seen_by(DST, DPORT, SRC, SPORT, True), seen_by(SRC, SPORT, DST, DPORT, False))
    talk = ["host", "host_port", "server", "service_port"]
    moments = (udp.select("ts_ms", BYTES, F.inline(roles)).where(F.col("service_port").isin(*ports))
               .groupBy(*talk, "ts_ms").agg(
                   F.count_if("is_reply").alias("replies"),
                   F.sum(F.when(F.col("is_reply"), F.col(BYTES))).alias("reply_bytes"),
                   F.sum(F.when(~F.col("is_reply"), F.col(BYTES))).alias("request_bytes"),
                   F.max(F.when(~F.col("is_reply"), F.col("ts_ms"))).alias("asked_ms")))

    piece = F.floor(F.col("ts_ms") / F.lit(answer_ms)).cast("long")
    pieces = F.when(F.col("asked_ms").isNull(), F.array(piece)).otherwise(F.array(piece, piece + 1))
    until_now = (Window.partitionBy(*talk, "piece").orderBy("ts_ms")
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    answered = (moments.withColumn("own_piece", piece).withColumn("piece", F.explode(pieces))
                .withColumn("last_asked", F.max("asked_ms").over(until_now))
                .where(F.col("piece") == F.col("own_piece")))
    unasked = F.coalesce(F.col("last_asked") < F.col("ts_ms") - answer_ms, F.lit(True))

    def total(column: str | Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    by_server = answered.groupBy("host", "service_port", "server").agg(
        total("replies").alias("replies"), total("reply_bytes").alias("reply_bytes"),
        total(F.when(unasked, F.col("replies"))).alias("unasked_replies"),
        total(F.when(unasked, F.col("reply_bytes"))).alias("unasked_bytes"),
        total("request_bytes").alias("request_bytes"))
    return by_server.groupBy("host", "service_port").agg(
        F.count_if(F.col("replies") > 0).alias("reflectors"),
        *[F.sum(c).alias(c) for c in ("replies", "reply_bytes", "unasked_replies", "unasked_bytes", "request_bytes")],
    ).where(F.col("replies") > 0)
