"""Every query over the tables against its DuckDB reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from flowsight.operators import oracle_sql as sql
from flowsight.plans import catalog

from conftest import assert_same_rows, data_dir, duck

CASES = {
    "ip_to_int": (catalog.run_ip_to_int, sql.IP_TO_INT_SQL),
    "tcp_flags": (catalog.run_tcp_flags, sql.TCP_FLAGS_SQL),
    "connection_state": (catalog.run_connection_state, sql.CONNECTION_STATE_SQL),
    "service_flags": (catalog.run_service_flags, sql.SERVICE_FLAGS_SQL),
    "rate_features": (catalog.run_rate_features, sql.RATE_FEATURES_SQL),
    "flag_indicators": (catalog.run_flag_indicators, sql.FLAG_INDICATORS_SQL),
    "port_indicators": (catalog.run_port_indicators, sql.PORT_INDICATORS_SQL),
    "protocol_indicators": (catalog.run_protocol_indicators, sql.PROTOCOL_INDICATORS_SQL),
    "syn_probe": (catalog.run_syn_probe, sql.SYN_PROBE_SQL),
    "destination_stats": (catalog.run_destination_stats, sql.DESTINATION_STATS_SQL),
    "source_stats": (catalog.run_source_stats, sql.SOURCE_STATS_SQL),
    "pair_stats": (catalog.run_pair_stats, sql.PAIR_STATS_SQL),
    "service_stats": (catalog.run_service_stats, sql.SERVICE_STATS_SQL),
    "payload_quantile": (catalog.run_payload_quantile, sql.PAYLOAD_QUANTILE_SQL),
    "scan_pairs": (catalog.run_scan_pairs, sql.SCAN_PAIRS_SQL),
    "enrich_flows": (catalog.run_enrich_flows, sql.ENRICH_FLOWS_SQL),
    "enrich_flows_by_address": (catalog.run_enrich_flows_by_address,
                                sql.ENRICH_FLOWS_BY_ADDRESS_SQL),
    "intensity_ratios": (catalog.run_intensity_ratios, sql.INTENSITY_RATIOS_SQL),
    "feature_matrix": (catalog.run_feature_matrix, sql.FEATURE_MATRIX_SQL),
    "detect_flood": (catalog.run_detect_flood, sql.DETECT_FLOOD_SQL),
    "detect_horizontal_scan": (catalog.run_detect_horizontal_scan,
                               sql.DETECT_HORIZONTAL_SCAN_SQL),
    "detect_vertical_scan": (catalog.run_detect_vertical_scan, sql.DETECT_VERTICAL_SCAN_SQL),
    "detector_summary": (catalog.run_detector_summary, sql.DETECTOR_SUMMARY_SQL),
    "preview_flows": (catalog.run_preview_flows, sql.PREVIEW_FLOWS_SQL),
    "join_labels": (catalog.run_join_labels, sql.JOIN_LABELS_SQL),
    "relabel_vertical_scans": (catalog.run_relabel_vertical_scans,
                               sql.RELABEL_VERTICAL_SCANS_SQL),
    "encode_labels": (catalog.run_encode_labels, sql.ENCODE_LABELS_SQL),
    "class_distribution": (catalog.run_class_distribution, sql.CLASS_DISTRIBUTION_SQL),
    "dataset_summary": (catalog.run_dataset_summary, sql.DATASET_SUMMARY_SQL),
    "conversation_key": (catalog.run_conversation_key, sql.CONVERSATION_KEY_SQL),
    "split_idle": (catalog.run_split_idle, sql.SPLIT_IDLE_SQL),
    "split_active": (catalog.run_split_active, sql.SPLIT_ACTIVE_SQL),
    "flow_records": (catalog.run_flow_records, sql.FLOW_RECORDS_SQL),
    "flow_records_first_flags": (catalog.run_flow_records_first_flags,
                                 sql.FLOW_RECORDS_FIRST_FLAGS_SQL),
    "flow_keys_from_packets": (catalog.run_flow_keys_from_packets,
                               sql.FLOW_KEYS_FROM_PACKETS_SQL),
    "aggregate_flows": (catalog.run_aggregate_flows, sql.DESTINATION_PROFILE_SQL),
    "destination_windows": (catalog.run_destination_windows, sql.DESTINATION_WINDOWS_SQL),
    "window_distinct": (catalog.run_window_distinct, sql.WINDOW_DISTINCT_SQL),
    "window_mode": (catalog.run_window_mode, sql.WINDOW_MODE_SQL),
    "destination_profile": (catalog.run_destination_profile, sql.DESTINATION_PROFILE_SQL),
    "write_flows": (catalog.run_write_flows, "SELECT * FROM flows"),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    run, reference = CASES[name]
    d = data_dir(folder)
    assert_same_rows(run(spark, d).collect(), duck(d).sql(reference).fetchall())
