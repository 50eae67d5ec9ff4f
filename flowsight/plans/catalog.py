"""Queries over a data folder of named Parquet tables.

Each ``run_<name>(spark, data_dir)`` reads the tables it needs from
``data_dir`` and returns the lazily planned result DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions import ip_to_int, tcp_flags
from flowsight.operators import amplification, assembly, detectors, enrich, features, incidents, labels, profile, stats, strays
from flowsight.schemas import DPORT, DST, FLAGS, IDENTITY, LABEL, SPORT, SRC
from flowsight.ml.classifier import FlowClassifier
from flowsight.ml.drift import feature_drift
from flowsight.ml.scaling import class_weights, standardize
from flowsight.ml.split import stratified_split
from flowsight.plans import capture, models, scoring, training
from flowsight.sources.captures import decode_captures, report_of
from flowsight.sources.csv import read_flows, write_flows
from flowsight.session import new_output_dir, saved
from flowsight.tables import read_table


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flows")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_labels")


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_keys")


# --- scalar functions over flows -------------------------------------------

def run_ip_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = _flows(spark, data_dir)
    addresses = flows.select(F.col(SRC).alias("address")).union(
        flows.select(F.col(DST).alias("address"))).distinct()
    return addresses.select("address", ip_to_int("address").alias("ip_int"))


def run_tcp_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    values = _flows(spark, data_dir).select(F.col(FLAGS).alias("flags")).distinct()
    return values.select("flags", tcp_flags("flags").alias("f")).select("flags", "f.*")


def run_connection_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.connection_flags(_flows(spark, data_dir)).select(
        *IDENTITY, "is_successful_connection", "is_failed_connection")


def run_service_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.service_flags(_flows(spark, data_dir)).select(
        *IDENTITY, "is_c4_candidate", "is_long_flow", "is_big_payload")


def run_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rate_features(_flows(spark, data_dir)).select(
        *IDENTITY, *features.RATE_FEATURES)


def run_flag_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.flag_indicators(_flows(spark, data_dir)).select(
        *IDENTITY, *features.FLAG_FEATURES)


def run_port_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.port_indicators(_flows(spark, data_dir)).select(
        *IDENTITY, *features.PORT_FEATURES)


def run_protocol_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.protocol_indicators(_flows(spark, data_dir)).select(
        *IDENTITY, *features.PROTOCOL_FEATURES)


def run_syn_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.syn_probe(_flows(spark, data_dir))


# --- statistics ---------------------------------------------------------------

def run_destination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.destination_stats(_flows(spark, data_dir))


def run_source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.source_stats(_flows(spark, data_dir))


def run_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pair_stats(_flows(spark, data_dir))


def run_service_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.service_stats(_flows(spark, data_dir))


def run_payload_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.payload_quantile(_flows(spark, data_dir))


def run_payload_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.payload_quantile_approx(_flows(spark, data_dir))


def run_scan_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.scan_pairs(_flows(spark, data_dir))


# --- enrichment and features ----------------------------------------------------

def run_enrich_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_flows(_flows(spark, data_dir))


def run_enrich_flows_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_flows(_flows(spark, data_dir), host_key="address")


def run_intensity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enrich.enrich_flows(_flows(spark, data_dir))
    return features.intensity_ratios(enriched).select(*IDENTITY, *features.RATIO_FEATURES)


def run_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_matrix(enrich.enrich_flows(_flows(spark, data_dir)))


# --- detectors ----------------------------------------------------------------

def run_detect_flood(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.detect_flood(_keys(spark, data_dir))


def run_detect_horizontal_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.detect_horizontal_scan(_keys(spark, data_dir))


def run_detect_vertical_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.detect_vertical_scan(_keys(spark, data_dir))


def run_detector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.detector_summary(_keys(spark, data_dir))


def run_preview_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.preview_flows(detectors.detect_flood(_keys(spark, data_dir)))


# --- labels ---------------------------------------------------------------------

def run_join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.join_labels(_labels(spark, data_dir), _flows(spark, data_dir))


def run_relabel_vertical_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = labels.join_labels(_labels(spark, data_dir), _flows(spark, data_dir))
    return labels.relabel_vertical_scans(joined).select(
        *IDENTITY, "label_before", F.col(LABEL).alias("label_after"))


def run_threshold_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = labels.join_labels(_labels(spark, data_dir), _flows(spark, data_dir))
    return detectors.threshold_tradeoffs(labels.relabel_vertical_scans(joined), LABEL)


def run_attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = labels.join_labels(_labels(spark, data_dir), _flows(spark, data_dir))
    return incidents.attack_incidents(labels.relabel_vertical_scans(joined), LABEL)


def run_recover_stray_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes the recovered labels as a label table."""
    folder = new_output_dir(spark, "recovered-labels")
    strays.recover_stray_labels(_labels(spark, data_dir), _flows(spark, data_dir)).write.parquet(f"{folder}/strays")
    found = spark.read.parquet(f"{folder}/strays")
    strays.recovered_labels(found).write.parquet(f"{folder}/flow_labels.parquet")
    return found


def run_encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.encode_labels(_labels(spark, data_dir)).select(*IDENTITY, LABEL, "label_code")


def run_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.class_distribution(_labels(spark, data_dir))


def run_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, lab, keys = _flows(spark, data_dir), _labels(spark, data_dir), _keys(spark, data_dir)
    return labels.dataset_summary({
        "flows": flows, "flow_labels": lab, "flow_keys": keys,
        "labelled_flows": labels.join_labels(lab, flows)})


# --- packets ----------------------------------------------------------------------

def _packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "packets")


def run_conversation_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembly.conversation_key(_packets(spark, data_dir)).select(
        "packet_id", "end_a_address", "end_a_port", "end_b_address", "end_b_port")


def run_split_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembly.split_idle(_packets(spark, data_dir))


def run_split_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembly.split_active(_packets(spark, data_dir))


def run_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembly.flow_records(_packets(spark, data_dir))


def run_flow_records_first_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembly.flow_records(_packets(spark, data_dir), flags="first")


def run_flow_keys_from_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembly.flow_keys(_packets(spark, data_dir))


# The destination-window spec of the flow exporter, as data: distinct, mode
# and mode count of seven packet fields per destination and 10-second window.
DESTINATION_WINDOW_SPEC = {
    "features": ["flowStartSeconds", "destinationIPAddress"]
    + [{op: [f]} for f in profile.PROFILE_FIELDS for op in ("distinct", "mode", "modeCount")]
    + ["packetTotalCount"],
    "bidirectional": True, "active_timeout": 1000, "idle_timeout": 1000,
    "key_features": ["destinationIPAddress", "__timeWindow10s"],
}


def run_aggregate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembly.aggregate_flows(_packets(spark, data_dir), DESTINATION_WINDOW_SPEC)


# Flow specs as their users write them: traffic between two hosts, and traffic to a service.
FLOW_SPECS = {
    "host_pair": """{"key_features": ["sourceIPAddress", "destinationIPAddress"],
                     "bidirectional": true, "active_timeout": 1000, "idle_timeout": 1000}""",
    "service": """{"key_features": ["destinationIPAddress", "destinationTransportPort", "protocolIdentifier"],
                   "bidirectional": false, "active_timeout": 600, "idle_timeout": 60}""",
}


def run_flow_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembly.flows_by_specs(_packets(spark, data_dir), FLOW_SPECS)


def run_destination_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.destination_windows(_packets(spark, data_dir))


def run_window_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.window_distinct(_packets(spark, data_dir))


def run_window_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.window_mode(_packets(spark, data_dir))


def run_destination_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.destination_profile(_packets(spark, data_dir))


def run_amplification_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    return amplification.amplification_victims(_packets(spark, data_dir))


# --- model jobs -------------------------------------------------------------------

def run_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.training_set(_flows(spark, data_dir), _labels(spark, data_dir))


def run_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.train_and_register(spark, data_dir).report


def run_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = models.trained_model(spark, data_dir)
    return scoring.classify_job(model, _flows(spark, data_dir),
                                new_output_dir(spark, "classify"))


def run_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = models.trained_model(spark, data_dir)
    folder = new_output_dir(spark, "model-copy")
    model.save(folder)
    fresh = spark.newSession()
    loaded = FlowClassifier.load(fresh, folder)
    if loaded.features != model.features:
        raise ValueError("loaded feature list differs from the saved one")
    matrix = scoring.scoring_matrix(_flows(spark, data_dir))
    both = loaded.predict(model.predict(matrix, "__c1", "prediction_saved"),
                          "__c2", "prediction_loaded")
    return both.select(*IDENTITY[:3], F.col("__raw_sport").alias(SPORT),
                       F.col("__raw_dport").alias(DPORT), "prediction_saved", "prediction_loaded")


def _raw_identity() -> list:
    return [*[F.col(c) for c in IDENTITY[:3]], F.col("__raw_sport").alias(SPORT),
            F.col("__raw_dport").alias(DPORT)]


def run_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training.labelled_rows(_flows(spark, data_dir), _labels(spark, data_dir))
    return stratified_split(rows, by=training.SPLIT_BY).select(*_raw_identity(), "label_code", "is_holdout")


def run_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_weights(training.labelled_rows(_flows(spark, data_dir), _labels(spark, data_dir)))


def run_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = saved(features.feature_matrix(enrich.enrich_flows(_flows(spark, data_dir))))
    return standardize(matrix, features.FEATURES)


def run_fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = models.trained_model(spark, data_dir)
    ts = training.training_set(_flows(spark, data_dir), _labels(spark, data_dir), raw_ports=True)
    train = saved(stratified_split(ts, by=training.SPLIT_BY).where(~F.col("is_holdout")))
    return model.predict(scoring.over_all_cores(train)).select(*_raw_identity(), "label_code", "predicted_code")


def run_suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.suspect_labels_job(_flows(spark, data_dir), _labels(spark, data_dir),
                                       new_output_dir(spark, "suspect-labels"))


def run_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flows of the folder's packets against its training set."""
    trained_on = training.training_set(_flows(spark, data_dir), _labels(spark, data_dir))
    arrived = saved(assembly.flow_records(_packets(spark, data_dir)))
    return feature_drift(trained_on, features.feature_matrix(enrich.enrich_flows(arrived)), features.FEATURES)


# --- capture jobs -------------------------------------------------------------------

def _captures(spark: SparkSession, data_dir: str, name: str = "captures") -> DataFrame:
    # A table with fewer files than cores is dealt to all of them before decoding.
    return scoring.over_all_cores(read_table(spark, data_dir, name))


def run_read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.capture_packets(_captures(spark, data_dir), new_output_dir(spark, "packets"))


def run_capture_flow_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.capture_flow_export(_captures(spark, data_dir),
                                       new_output_dir(spark, "capture-export"))


def run_sensor_flow_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.sensor_flow_export(_captures(spark, data_dir, "sensor_captures"),
                                      new_output_dir(spark, "sensor-export"))


def run_site_flow_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.site_flow_export(_captures(spark, data_dir, "sensor_captures"), new_output_dir(spark, "site-export"))


def run_capture_destination_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.capture_destination_profile(_captures(spark, data_dir),
                                               new_output_dir(spark, "capture-profile"))


def run_threshold_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.threshold_detection_job(_captures(spark, data_dir),
                                           new_output_dir(spark, "threshold-detection"))


def run_attack_packet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.attack_packet_export(_captures(spark, data_dir), new_output_dir(spark, "attack-packets"))


def run_anonymized_captures(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Without a ``secret``, one is drawn that nobody keeps."""
    return capture.anonymous_captures_job(_captures(spark, data_dir), secret or secrets.token_bytes(32),
                                          new_output_dir(spark, "anonymous-captures"))


def run_capture_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = models.trained_model(spark, data_dir)
    return capture.capture_classify_job(_captures(spark, data_dir), model,
                                        new_output_dir(spark, "capture-classify"))


def run_write_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_output_dir(spark, "flow-export")
    write_flows(_flows(spark, data_dir), folder)
    return read_flows(spark, folder)


def run_capture_decode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_of(decode_captures(_captures(spark, data_dir)))
