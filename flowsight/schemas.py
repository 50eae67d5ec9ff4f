"""Column names and types of the tables the library reads and writes.

The names are those of the IPFIX-style flow export, which is the data
contract between capture, feature and model stages.
"""

from __future__ import annotations

from pyspark.sql import types as T

START = "flowStartMilliseconds"
END = "flowEndMilliseconds"
DURATION = "flowDurationMilliseconds"
SRC = "sourceIPAddress"
DST = "destinationIPAddress"
SPORT = "sourceTransportPort"
DPORT = "destinationTransportPort"
PACKETS = "packetTotalCount"
BYTES = "octetTotalCount"
PROTOCOL = "protocolIdentifier"
FLAGS = "_tcpFlags"
TTL = "ipTTL"
LABEL = "Attack_Type_enc"

# Flow identity: both addresses, both ports and the start time (protocol is
# not part of it).
IDENTITY = [START, SRC, DST, SPORT, DPORT]

# The 11 exported flow columns in the flow spec's order.
FLOW_COLUMNS = [START, END, DURATION, SRC, DST, SPORT, DPORT, PACKETS, BYTES, PROTOCOL, FLAGS]

_TYPES = {
    START: T.LongType(), END: T.LongType(), DURATION: T.LongType(),
    SRC: T.StringType(), DST: T.StringType(),
    SPORT: T.IntegerType(), DPORT: T.IntegerType(),
    PACKETS: T.LongType(), BYTES: T.LongType(),
    PROTOCOL: T.IntegerType(), FLAGS: T.StringType(),
    TTL: T.IntegerType(), LABEL: T.StringType(),
    "packet_id": T.LongType(), "ts_ms": T.LongType(),
    "Binary_Label": T.IntegerType(), "prediction": T.StringType(),
}


def spark_type(name: str) -> T.DataType:
    return _TYPES[name]


def struct_of(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[n], True) for n in names])


FLOW_SCHEMA = struct_of(FLOW_COLUMNS)
KEY_SCHEMA = struct_of(IDENTITY)
LABEL_SCHEMA = struct_of(IDENTITY + [LABEL])

PACKET_COLUMNS = ["packet_id", "ts_ms", SRC, DST, SPORT, DPORT, PROTOCOL, TTL, FLAGS, BYTES]
PACKET_SCHEMA = struct_of(PACKET_COLUMNS)
