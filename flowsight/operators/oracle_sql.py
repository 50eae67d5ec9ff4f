"""Reference SQL for DuckDB that states what the flow-table queries return.

Each constant is a query over views named after the tables (``flows``,
``flow_labels``, ``flow_keys``, ``packets``).  Tests run it in DuckDB and
compare its rows with the Spark operator's.
"""

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"


def ip_int_sql(col: str) -> str:
    """DuckDB expression for the host number of an address column."""
    parts = " + ".join(
        f"CAST(split_part({col}, '.', {i + 1}) AS BIGINT) * {w}"
        for i, w in enumerate((16777216, 65536, 256, 1)))
    quad = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
    return f"(CASE WHEN regexp_full_match({col}, '{quad}') THEN {parts} ELSE 0 END)"


def has_flag_sql(col: str, letter: str) -> str:
    return f"coalesce(contains(upper({col}), '{letter}'), false)"


SRC_INT = ip_int_sql("sourceIPAddress")
DST_INT = ip_int_sql("destinationIPAddress")

IP_TO_INT_SQL = f"""
SELECT address, {ip_int_sql('address')} AS ip_int
FROM (SELECT sourceIPAddress AS address FROM flows
      UNION SELECT destinationIPAddress FROM flows)
"""

TCP_FLAGS_SQL = f"""
SELECT flags,
       {has_flag_sql('flags', 'S')} AS has_syn, {has_flag_sql('flags', 'A')} AS has_ack,
       {has_flag_sql('flags', 'F')} AS has_fin, {has_flag_sql('flags', 'R')} AS has_rst,
       {has_flag_sql('flags', 'P')} AS has_psh, {has_flag_sql('flags', 'U')} AS has_urg
FROM (SELECT DISTINCT _tcpFlags AS flags FROM flows)
"""

_ID = ("flowStartMilliseconds, sourceIPAddress, destinationIPAddress, "
       "sourceTransportPort, destinationTransportPort")

CONNECTION_STATE_SQL = f"""
SELECT {_ID},
       {has_flag_sql('_tcpFlags', 'S')} AND {has_flag_sql('_tcpFlags', 'A')} AS is_successful_connection,
       {has_flag_sql('_tcpFlags', 'S')} AND NOT {has_flag_sql('_tcpFlags', 'A')} AS is_failed_connection
FROM flows
"""

PAYLOAD_QUANTILE_SQL = """
SELECT quantile_cont(octetTotalCount, 0.75)::DOUBLE AS q75 FROM flows
"""

_SERVICE_PORTS = ("21, 22, 23, 25, 53, 67, 68, 69, 80, 110, 123, 137, 138, 139, 143, 161, "
                  "162, 389, 443, 445, 512, 513, 514, 1433, 1434, 1521, 2049, 2375, 3306, "
                  "3389, 5432, 5900, 5901, 5902, 6379, 6443, 9200, 27017")

_FLAGGED_FLOWS = f"""
SELECT *,
  {SRC_INT} AS src_ip_int, {DST_INT} AS dst_ip_int,
  {has_flag_sql('_tcpFlags', 'S')} AS has_syn, {has_flag_sql('_tcpFlags', 'A')} AS has_ack,
  {has_flag_sql('_tcpFlags', 'S')} AND {has_flag_sql('_tcpFlags', 'A')} AS is_successful_connection,
  {has_flag_sql('_tcpFlags', 'S')} AND NOT {has_flag_sql('_tcpFlags', 'A')} AS is_failed_connection,
  coalesce(destinationTransportPort IN ({_SERVICE_PORTS}), false) AS is_c4_candidate,
  coalesce(flowDurationMilliseconds > 10000, false) AS is_long_flow,
  coalesce(octetTotalCount > (SELECT quantile_cont(octetTotalCount, 0.75) FROM flows), false)
    AS is_big_payload
FROM flows
"""

SERVICE_FLAGS_SQL = f"""
SELECT {_ID}, is_c4_candidate, is_long_flow, is_big_payload FROM ({_FLAGGED_FLOWS})
"""

DESTINATION_STATS_SQL = f"""
SELECT dst_ip_int, count(DISTINCT src_ip_int) AS unique_src_per_dst,
       sum(packetTotalCount)::BIGINT AS total_packets_to_dst,
       sum(octetTotalCount)::BIGINT AS total_bytes_to_dst
FROM ({_FLAGGED_FLOWS}) GROUP BY dst_ip_int
"""

SOURCE_STATS_SQL = f"""
SELECT src_ip_int, count(DISTINCT dst_ip_int) AS unique_dst_per_src,
       count(DISTINCT destinationTransportPort) AS dst_port_diversity,
       sum(packetTotalCount)::BIGINT AS total_packets_from_src,
       sum(octetTotalCount)::BIGINT AS total_bytes_from_src,
       count(DISTINCT dst_ip_int) * count(DISTINCT destinationTransportPort) AS src_scan_reputation
FROM ({_FLAGGED_FLOWS}) GROUP BY src_ip_int
"""

PAIR_STATS_SQL = f"""
SELECT *, c3_dst_port_diversity / (c3_flow_count + 1.0) AS c3_port_diversity_ratio,
       c3_failed_conns / (c3_successful_conns + 1.0) AS c3_failure_ratio
FROM (SELECT src_ip_int, dst_ip_int,
             count(DISTINCT destinationTransportPort) AS c3_dst_port_diversity,
             count(*) AS c3_flow_count,
             count(*) FILTER (WHERE is_successful_connection) AS c3_successful_conns,
             count(*) FILTER (WHERE is_failed_connection) AS c3_failed_conns
      FROM ({_FLAGGED_FLOWS}) GROUP BY src_ip_int, dst_ip_int)
"""

SERVICE_STATS_SQL = f"""
SELECT *, c4_long_flows_from_src / (c4_flows_from_src + 1.0) AS c4_long_ratio_src,
       c4_big_payload_flows_from_src / (c4_flows_from_src + 1.0) AS c4_big_payload_ratio_src
FROM (SELECT src_ip_int, count(*) AS c4_flows_from_src,
             count(*) FILTER (WHERE is_long_flow) AS c4_long_flows_from_src,
             count(*) FILTER (WHERE is_big_payload) AS c4_big_payload_flows_from_src
      FROM ({_FLAGGED_FLOWS}) WHERE is_c4_candidate GROUP BY src_ip_int)
"""

SCAN_PAIRS_SQL = """
SELECT sourceIPAddress, destinationIPAddress,
       count(DISTINCT destinationTransportPort) AS unique_ports, count(*) AS total_flows
FROM flows GROUP BY sourceIPAddress, destinationIPAddress
HAVING count(DISTINCT destinationTransportPort) >= 50 AND count(*) >= 50
"""


def enrich_sql(src_key: str, dst_key: str) -> str:
    """Enriched flows with statistics grouped by the given host key expressions."""
    return f"""
WITH f AS (SELECT *, {src_key} AS sk, {dst_key} AS dk FROM ({_FLAGGED_FLOWS})),
d AS (SELECT dk, count(DISTINCT sk) AS unique_src_per_dst,
             sum(packetTotalCount)::BIGINT AS total_packets_to_dst,
             sum(octetTotalCount)::BIGINT AS total_bytes_to_dst
      FROM f GROUP BY dk),
s AS (SELECT sk, count(DISTINCT dk) AS unique_dst_per_src,
             count(DISTINCT destinationTransportPort) AS dst_port_diversity,
             sum(packetTotalCount)::BIGINT AS total_packets_from_src,
             sum(octetTotalCount)::BIGINT AS total_bytes_from_src
      FROM f GROUP BY sk),
p AS (SELECT sk, dk, count(DISTINCT destinationTransportPort) AS c3_dst_port_diversity,
             count(*) AS c3_flow_count,
             count(*) FILTER (WHERE is_successful_connection) AS c3_successful_conns,
             count(*) FILTER (WHERE is_failed_connection) AS c3_failed_conns
      FROM f GROUP BY sk, dk),
c AS (SELECT sk, count(*) AS c4_flows_from_src,
             count(*) FILTER (WHERE is_long_flow) AS c4_long_flows_from_src,
             count(*) FILTER (WHERE is_big_payload) AS c4_big_payload_flows_from_src
      FROM f WHERE is_c4_candidate GROUP BY sk)
SELECT f.flowStartMilliseconds, f.flowEndMilliseconds, f.flowDurationMilliseconds,
       f.sourceIPAddress, f.destinationIPAddress, f.sourceTransportPort,
       f.destinationTransportPort, f.packetTotalCount, f.octetTotalCount,
       f.protocolIdentifier, f._tcpFlags, f.src_ip_int, f.dst_ip_int, f.has_syn, f.has_ack,
       f.is_successful_connection, f.is_failed_connection, f.is_c4_candidate, f.is_long_flow,
       f.is_big_payload,
       coalesce(d.unique_src_per_dst, 1) AS unique_src_per_dst,
       coalesce(d.total_packets_to_dst, f.packetTotalCount) AS total_packets_to_dst,
       coalesce(d.total_bytes_to_dst, f.octetTotalCount) AS total_bytes_to_dst,
       coalesce(s.unique_dst_per_src, 1) AS unique_dst_per_src,
       coalesce(s.dst_port_diversity, 1) AS dst_port_diversity,
       coalesce(s.total_packets_from_src, f.packetTotalCount) AS total_packets_from_src,
       coalesce(s.total_bytes_from_src, f.octetTotalCount) AS total_bytes_from_src,
       coalesce(s.unique_dst_per_src, 1) * coalesce(s.dst_port_diversity, 1) AS src_scan_reputation,
       coalesce(p.c3_dst_port_diversity, 0) AS c3_dst_port_diversity,
       coalesce(p.c3_flow_count, 0) AS c3_flow_count,
       coalesce(p.c3_successful_conns, 0) AS c3_successful_conns,
       coalesce(p.c3_failed_conns, 0) AS c3_failed_conns,
       coalesce(p.c3_dst_port_diversity / (p.c3_flow_count + 1.0), 0) AS c3_port_diversity_ratio,
       coalesce(p.c3_failed_conns / (p.c3_successful_conns + 1.0), 0) AS c3_failure_ratio,
       coalesce(c.c4_flows_from_src, 0) AS c4_flows_from_src,
       coalesce(c.c4_long_flows_from_src, 0) AS c4_long_flows_from_src,
       coalesce(c.c4_big_payload_flows_from_src, 0) AS c4_big_payload_flows_from_src,
       coalesce(c.c4_long_flows_from_src / (c.c4_flows_from_src + 1.0), 0) AS c4_long_ratio_src,
       coalesce(c.c4_big_payload_flows_from_src / (c.c4_flows_from_src + 1.0), 0)
         AS c4_big_payload_ratio_src
FROM f LEFT JOIN d ON f.dk = d.dk LEFT JOIN s ON f.sk = s.sk
       LEFT JOIN p ON f.sk = p.sk AND f.dk = p.dk LEFT JOIN c ON f.sk = c.sk
"""


ENRICH_FLOWS_SQL = enrich_sql("src_ip_int", "dst_ip_int")
ENRICH_FLOWS_BY_ADDRESS_SQL = enrich_sql("sourceIPAddress", "destinationIPAddress")


def _num(c: str) -> str:
    return f"coalesce(CAST({c} AS DOUBLE), 0.0)"


def _per(a: str, b: str) -> str:
    return f"({_num(a)} / ({_num(b)} + 1.0))"


def _i(cond: str) -> str:
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"


RATE_FEATURES_SQL = f"""
SELECT {_ID}, {_per('octetTotalCount', 'packetTotalCount')} AS avg_packet_size,
       {_per('packetTotalCount', 'flowDurationMilliseconds')} * 1000 AS packets_per_second,
       {_per('octetTotalCount', 'flowDurationMilliseconds')} * 1000 AS bytes_per_second
FROM flows
"""

_SYN, _ACK, _RST = (has_flag_sql("_tcpFlags", x) for x in "SAR")

FLAG_INDICATORS_SQL = f"""
SELECT {_ID}, {_i(_SYN)} AS has_syn, {_i(_RST)} AS has_rst,
       {_i(f'{_SYN} AND NOT {_ACK}')} AS is_syn_only
FROM flows
"""

PORT_INDICATORS_SQL = f"""
SELECT {_ID}, {_i("coalesce(destinationTransportPort, 0) < 1024")} AS is_well_known_port,
       {_i("coalesce(destinationTransportPort, 0) IN (80, 443)")} AS is_http_port,
       {_i("coalesce(destinationTransportPort, 0) = 22")} AS is_ssh_port
FROM flows
"""

PROTOCOL_INDICATORS_SQL = f"""
SELECT {_ID}, {_i("coalesce(protocolIdentifier = 6, false)")} AS is_tcp,
       {_i("coalesce(protocolIdentifier = 17, false)")} AS is_udp,
       {_i("coalesce(protocolIdentifier = 1, false)")} AS is_icmp
FROM flows
"""

INTENSITY_RATIOS_SQL = f"""
SELECT {_ID}, {_per('unique_dst_per_src', 'total_packets_from_src')} AS dst_per_src_ratio,
       {_per('unique_src_per_dst', 'total_packets_to_dst')} AS src_per_dst_ratio
FROM ({ENRICH_FLOWS_SQL})
"""

_AGG = ["unique_dst_per_src", "unique_src_per_dst", "dst_port_diversity",
        "total_packets_from_src", "total_bytes_from_src", "total_packets_to_dst",
        "total_bytes_to_dst", "src_scan_reputation", "c3_dst_port_diversity", "c3_flow_count",
        "c3_successful_conns", "c3_failed_conns", "c3_port_diversity_ratio", "c3_failure_ratio",
        "c4_flows_from_src", "c4_long_flows_from_src", "c4_big_payload_flows_from_src",
        "c4_long_ratio_src", "c4_big_payload_ratio_src"]


def feature_matrix_sql(source: str, extra: str = "") -> str:
    """The feature matrix over an enriched relation, optionally with extra columns."""
    agg = ", ".join(f"{_num(c)} AS {c}" for c in _AGG)
    port = _num("destinationTransportPort")
    return f"""
SELECT flowStartMilliseconds, sourceIPAddress, destinationIPAddress,
       {_num('sourceTransportPort')} AS sourceTransportPort,
       {port} AS destinationTransportPort,
       {_num('flowDurationMilliseconds')} AS flowDurationMilliseconds,
       {_num('packetTotalCount')} AS packetTotalCount, {_num('octetTotalCount')} AS octetTotalCount,
       {_num('protocolIdentifier')} AS protocolIdentifier, {agg},
       {_per('octetTotalCount', 'packetTotalCount')} AS avg_packet_size,
       {_per('packetTotalCount', 'flowDurationMilliseconds')} * 1000 AS packets_per_second,
       {_per('octetTotalCount', 'flowDurationMilliseconds')} * 1000 AS bytes_per_second,
       {_per('unique_dst_per_src', 'total_packets_from_src')} AS dst_per_src_ratio,
       {_per('unique_src_per_dst', 'total_packets_to_dst')} AS src_per_dst_ratio,
       {_i(_SYN)}::DOUBLE AS has_syn, {_i(_RST)}::DOUBLE AS has_rst,
       {_i(f'{_SYN} AND NOT {_ACK}')}::DOUBLE AS is_syn_only,
       {_i(f'{port} < 1024')}::DOUBLE AS is_well_known_port,
       {_i(f'{port} IN (80, 443)')}::DOUBLE AS is_http_port,
       {_i(f'{port} = 22')}::DOUBLE AS is_ssh_port,
       {_i("coalesce(protocolIdentifier = 6, false)")}::DOUBLE AS is_tcp,
       {_i("coalesce(protocolIdentifier = 17, false)")}::DOUBLE AS is_udp,
       {_i("coalesce(protocolIdentifier = 1, false)")}::DOUBLE AS is_icmp{extra}
FROM ({source})
"""


FEATURE_MATRIX_SQL = feature_matrix_sql(ENRICH_FLOWS_SQL)

SYN_PROBE_SQL = """
SELECT * FROM flows
WHERE flowDurationMilliseconds = 0 AND packetTotalCount = 1 AND octetTotalCount = 44
  AND protocolIdentifier = 6 AND _tcpFlags = 'S'
"""

_KEYS = "SELECT * FROM flow_keys"


def _groups_sql(keys: list[str], value: str, name: str) -> str:
    cols = ", ".join(keys)
    notnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT {cols}, count(DISTINCT {value}) AS {name} FROM flow_keys "
            f"WHERE {notnull} GROUP BY {cols}")


_FLOOD_G = _groups_sql(["destinationIPAddress"], "sourceIPAddress", "distinctSourceCount")
_HORIZ_G = _groups_sql(["sourceIPAddress", "destinationTransportPort"], "destinationIPAddress",
                       "distinctDestCount")
_VERT_G = _groups_sql(["sourceIPAddress", "destinationIPAddress"], "destinationTransportPort",
                      "distinctDestPortCount")

DETECT_FLOOD_SQL = f"""
WITH g AS ({_FLOOD_G}),
t AS (SELECT avg(distinctSourceCount) + 35 * stddev_samp(distinctSourceCount) AS th FROM g),
hit AS (SELECT destinationIPAddress FROM g, t WHERE distinctSourceCount > th)
SELECT k.flowStartMilliseconds, k.sourceIPAddress, k.destinationIPAddress,
       k.sourceTransportPort, k.destinationTransportPort,
       CASE WHEN hit.destinationIPAddress IS NULL THEN 0 ELSE 1 END AS Binary_Label,
       CASE WHEN hit.destinationIPAddress IS NULL THEN '' ELSE 'C1' END AS prediction
FROM flow_keys k LEFT JOIN hit ON k.destinationIPAddress = hit.destinationIPAddress
"""


def _scan_sql(groups: str, keys: str, column: str, k: float) -> str:
    return f"""
WITH g AS ({groups}),
t AS (SELECT avg({column}) AS m, avg({column}) + {k} * stddev_samp({column}) AS th FROM g),
f AS (SELECT {keys}, {column}, m AS mean, th AS threshold FROM g, t WHERE {column} > th)
SELECT *, (SELECT coalesce(sum({column}), 0) FROM f)::BIGINT AS flagged_sum FROM f
"""


DETECT_HORIZONTAL_SCAN_SQL = _scan_sql(_HORIZ_G, "sourceIPAddress, destinationTransportPort",
                                       "distinctDestCount", 1)
DETECT_VERTICAL_SCAN_SQL = _scan_sql(_VERT_G, "sourceIPAddress, destinationIPAddress",
                                     "distinctDestPortCount", 50)


def _summary_sql(name: str, groups: str, column: str, k: float) -> str:
    return f"""
SELECT '{name}' AS detector, {float(k)}::DOUBLE AS k, count(*) AS groups, avg({column}) AS mean,
       max(th) AS threshold, count(*) FILTER (WHERE {column} > th) AS flagged,
       coalesce(sum({column}) FILTER (WHERE {column} > th), 0)::BIGINT AS flagged_sum
FROM ({groups}) g,
     (SELECT avg({column}) + {k} * stddev_samp({column}) AS th FROM ({groups})) t
"""


DETECTOR_SUMMARY_SQL = " UNION ALL ".join([
    _summary_sql("flood", _FLOOD_G, "distinctSourceCount", 35),
    _summary_sql("horizontal_scan", _HORIZ_G, "distinctDestCount", 1),
    _summary_sql("vertical_scan", _VERT_G, "distinctDestPortCount", 50)])

PREVIEW_FLOWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flowStartMilliseconds, sourceIPAddress,
         destinationIPAddress, sourceTransportPort NULLS FIRST,
         destinationTransportPort NULLS FIRST) AS INTEGER) AS rank, *
FROM ({DETECT_FLOOD_SQL})
ORDER BY flowStartMilliseconds, sourceIPAddress, destinationIPAddress,
         sourceTransportPort NULLS FIRST, destinationTransportPort NULLS FIRST
LIMIT 10
"""

JOIN_LABELS_SQL = """
SELECT f.*, l.Attack_Type_enc
FROM flows f JOIN flow_labels l
  ON f.flowStartMilliseconds IS NOT DISTINCT FROM l.flowStartMilliseconds
 AND f.sourceIPAddress IS NOT DISTINCT FROM l.sourceIPAddress
 AND f.destinationIPAddress IS NOT DISTINCT FROM l.destinationIPAddress
 AND f.sourceTransportPort IS NOT DISTINCT FROM l.sourceTransportPort
 AND f.destinationTransportPort IS NOT DISTINCT FROM l.destinationTransportPort
"""

_RELABELED = f"""
WITH j AS ({JOIN_LABELS_SQL}),
p AS (SELECT sourceIPAddress AS ps, destinationIPAddress AS pd FROM j
      GROUP BY 1, 2 HAVING count(DISTINCT destinationTransportPort) >= 50 AND count(*) >= 50)
SELECT j.*, j.Attack_Type_enc AS label_before,
       CASE WHEN p.ps IS NOT NULL AND coalesce(flowDurationMilliseconds = 0
              AND packetTotalCount = 1 AND octetTotalCount = 44 AND protocolIdentifier = 6
              AND _tcpFlags = 'S', false) THEN 'C3' ELSE j.Attack_Type_enc END AS label_after
FROM j LEFT JOIN p ON j.sourceIPAddress = p.ps AND j.destinationIPAddress = p.pd
"""

RELABEL_VERTICAL_SCANS_SQL = f"SELECT {_ID}, label_before, label_after FROM ({_RELABELED})"

_CODE = ("CASE {c} WHEN 'Normal' THEN 0 WHEN 'C1' THEN 1 WHEN 'C2' THEN 2 WHEN 'C3' THEN 3 "
         "WHEN 'C4' THEN 4 WHEN 'C5' THEN 5 WHEN 'C6' THEN 6 WHEN 'C7' THEN 7 WHEN 'C8' THEN 8 END")

ENCODE_LABELS_SQL = f"""
SELECT {_ID}, Attack_Type_enc, CAST({_CODE.format(c='Attack_Type_enc')} AS INTEGER) AS label_code
FROM flow_labels
"""

CLASS_DISTRIBUTION_SQL = """
SELECT Attack_Type_enc AS class, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Attack_Type_enc NULLS FIRST) AS INTEGER)
         AS rank
FROM flow_labels GROUP BY Attack_Type_enc
"""

DATASET_SUMMARY_SQL = f"""
SELECT 'flows' AS dataset, count(*) AS n_rows, 11 AS n_columns FROM flows
UNION ALL SELECT 'flow_labels', count(*), 6 FROM flow_labels
UNION ALL SELECT 'flow_keys', count(*), 5 FROM flow_keys
UNION ALL SELECT 'labelled_flows', count(*), 12 FROM ({JOIN_LABELS_SQL})
"""


# --- packets: conversations, sessions, flows and windows ----------------------

_KEYED_PACKETS = """
SELECT *,
  CASE WHEN sf THEN sourceIPAddress ELSE destinationIPAddress END AS ka,
  coalesce(CASE WHEN sf THEN sourceTransportPort ELSE destinationTransportPort END, -1) AS kpa,
  CASE WHEN sf THEN destinationIPAddress ELSE sourceIPAddress END AS kb,
  coalesce(CASE WHEN sf THEN destinationTransportPort ELSE sourceTransportPort END, -1) AS kpb
FROM (SELECT *, (sourceIPAddress < destinationIPAddress) OR (sourceIPAddress = destinationIPAddress
        AND (sourceTransportPort IS NULL OR (destinationTransportPort IS NOT NULL
             AND sourceTransportPort <= destinationTransportPort))) AS sf
      FROM packets)
"""

CONVERSATION_KEY_SQL = f"""
SELECT packet_id,
  CASE WHEN sf THEN sourceIPAddress ELSE destinationIPAddress END AS end_a_address,
  CASE WHEN sf THEN sourceTransportPort ELSE destinationTransportPort END AS end_a_port,
  CASE WHEN sf THEN destinationIPAddress ELSE sourceIPAddress END AS end_b_address,
  CASE WHEN sf THEN destinationTransportPort ELSE sourceTransportPort END AS end_b_port
FROM ({_KEYED_PACKETS})
"""

_K = "ka, kpa, kb, kpb"
_KJ = "{a}.ka = {b}.ka AND {a}.kpa = {b}.kpa AND {a}.kb = {b}.kb AND {a}.kpb = {b}.kpb"

_SESSIONS = f"""
SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1000000 THEN 1 ELSE 0 END) OVER (
            PARTITION BY {_K} ORDER BY ts_ms, packet_id ROWS UNBOUNDED PRECEDING) AS sess
FROM (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY {_K} ORDER BY ts_ms, packet_id) AS gap
      FROM ({_KEYED_PACKETS}))
"""

SPLIT_IDLE_SQL = f"""
SELECT packet_id, min(ts_ms) OVER (PARTITION BY {_K}, sess) AS session_start_ms
FROM ({_SESSIONS})
"""

_ASSIGNED = f"""
WITH RECURSIVE s AS ({_SESSIONS}),
d AS (SELECT DISTINCT {_K}, sess, ts_ms, ts_ms + 1000000 AS lim FROM s),
nx AS MATERIALIZED (SELECT a.ka, a.kpa, a.kb, a.kpb, a.sess, a.ts_ms AS t, b.ts_ms AS nxt
       FROM d a ASOF LEFT JOIN d b ON {_KJ.format(a='a', b='b')} AND a.sess = b.sess
                                      AND a.lim < b.ts_ms),
c AS (SELECT {_K}, sess, min(ts_ms) AS start FROM d GROUP BY {_K}, sess
      UNION ALL
      SELECT c.ka, c.kpa, c.kb, c.kpb, c.sess, nx.nxt FROM c JOIN nx
        ON {_KJ.format(a='c', b='nx')} AND c.sess = nx.sess AND c.start = nx.t
      WHERE nx.nxt IS NOT NULL)
SELECT s.*, c.start AS flow_start
FROM s ASOF JOIN (SELECT * FROM c) c ON {_KJ.format(a='s', b='c')} AND s.sess = c.sess AND s.ts_ms >= c.start
"""

SPLIT_ACTIVE_SQL = f"SELECT packet_id, flow_start AS flow_start_ms FROM ({_ASSIGNED})"

_MASK = " + ".join(f"CASE WHEN {has_flag_sql('_tcpFlags', ch)} THEN {1 << i} ELSE 0 END"
                   for i, ch in enumerate("FSRPAU"))
_UNION = "concat(" + ", ".join(f"CASE WHEN (m & {1 << i}) <> 0 THEN '{ch}' ELSE '' END"
                               for i, ch in enumerate("FSRPAU")) + ")"


def _flow_records_sql(flags: str) -> str:
    flag_col = (f"nullif({_UNION}, '')" if flags == "union" else "first_flags")
    return f"""
SELECT start AS flowStartMilliseconds, fin AS flowEndMilliseconds,
       fin - start AS flowDurationMilliseconds, src AS sourceIPAddress,
       dst AS destinationIPAddress, sport AS sourceTransportPort,
       dport AS destinationTransportPort, pkts AS packetTotalCount, bytes AS octetTotalCount,
       proto AS protocolIdentifier, {flag_col} AS _tcpFlags
FROM (SELECT min(ts_ms) AS start, max(ts_ms) AS fin, count(*) AS pkts,
             sum(octetTotalCount)::BIGINT AS bytes, bit_or({_MASK}) AS m,
             first(sourceIPAddress ORDER BY ts_ms, packet_id) AS src,
             first(destinationIPAddress ORDER BY ts_ms, packet_id) AS dst,
             first(sourceTransportPort ORDER BY ts_ms, packet_id) AS sport,
             first(destinationTransportPort ORDER BY ts_ms, packet_id) AS dport,
             first(protocolIdentifier ORDER BY ts_ms, packet_id) AS proto,
             first(_tcpFlags ORDER BY ts_ms, packet_id) AS first_flags
      FROM ({_ASSIGNED}) GROUP BY {_K}, flow_start)
"""


FLOW_RECORDS_SQL = _flow_records_sql("union")
FLOW_RECORDS_FIRST_FLAGS_SQL = _flow_records_sql("first")
FLOW_KEYS_FROM_PACKETS_SQL = f"""
SELECT flowStartMilliseconds, sourceIPAddress, destinationIPAddress, sourceTransportPort,
       destinationTransportPort FROM ({FLOW_RECORDS_SQL})
"""

_PROFILE_FIELDS = ["sourceIPAddress", "sourceTransportPort", "destinationTransportPort",
                   "protocolIdentifier", "ipTTL", "_tcpFlags", "octetTotalCount"]

DESTINATION_WINDOWS_SQL = """
SELECT floor(min(ts_ms) / 1000)::BIGINT AS flowStartSeconds, destinationIPAddress,
       count(*) AS packetTotalCount
FROM packets GROUP BY destinationIPAddress, floor(ts_ms / 10000)
"""

WINDOW_DISTINCT_SQL = (
    "SELECT floor(min(ts_ms) / 1000)::BIGINT AS flowStartSeconds, destinationIPAddress, "
    + ", ".join(f"count(DISTINCT {f}) AS distinct_{f}" for f in _PROFILE_FIELDS)
    + " FROM packets GROUP BY destinationIPAddress, floor(ts_ms / 10000)")


def _mode_sql(with_distinct: bool) -> str:
    parts = []
    for i, f in enumerate(_PROFILE_FIELDS):
        parts.append(f"""
m{i} AS (SELECT d, w, arg_min(v, (-n, v)) AS mode_{f}, max(n) AS modeCount_{f}
         FROM (SELECT destinationIPAddress AS d, floor(ts_ms / 10000) AS w, {f} AS v,
                      count(*) AS n
               FROM packets WHERE {f} IS NOT NULL GROUP BY 1, 2, 3) GROUP BY d, w)""")
    base = ("g AS (SELECT destinationIPAddress AS d, floor(ts_ms / 10000) AS w, "
            "floor(min(ts_ms) / 1000)::BIGINT AS flowStartSeconds, count(*) AS packetTotalCount"
            + "".join(f", count(DISTINCT {f}) AS distinct_{f}" for f in _PROFILE_FIELDS)
            + " FROM packets GROUP BY 1, 2)")
    cols = ["g.flowStartSeconds", "g.d AS destinationIPAddress"]
    for i, f in enumerate(_PROFILE_FIELDS):
        if with_distinct:
            cols.append(f"g.distinct_{f}")
        cols += [f"m{i}.mode_{f}", f"coalesce(m{i}.modeCount_{f}, 0) AS modeCount_{f}"]
    if with_distinct:
        cols.append("g.packetTotalCount")
    joins = " ".join(f"LEFT JOIN m{i} ON g.d = m{i}.d AND g.w = m{i}.w"
                     for i in range(len(_PROFILE_FIELDS)))
    return ("WITH " + base + "," + ",".join(parts) + " SELECT " + ", ".join(cols)
            + " FROM g " + joins)


WINDOW_MODE_SQL = _mode_sql(False)
DESTINATION_PROFILE_SQL = _mode_sql(True)
