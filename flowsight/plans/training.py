"""Training: labelled flows to a persisted classifier with its hold-out report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.functions.classes import class_code, class_name
from flowsight.ml.classifier import BoostingParams, FlowClassifier, fit_classifier
from flowsight.ml.evaluation import classification_report, confusion_matrix
from flowsight.ml.scaling import with_weights
from flowsight.ml.split import stratified_split
from flowsight.ml.suspects import suspect_labels
from flowsight.operators.enrich import enrich_flows
from flowsight.operators.features import FEATURES, MATRIX_COLUMNS, feature_matrix
from flowsight.operators.labels import join_labels, relabel_vertical_scans
from flowsight.schemas import DPORT, DST, IDENTITY, LABEL, SPORT, SRC, START
from flowsight.session import saved, shared_dir
from flowsight.sources.csv import write_csv

RAW_PORTS = ["__raw_sport", "__raw_dport"]
# What decides whether a row is held out.
SPLIT_BY = [START, SRC, DST, *RAW_PORTS, "label_code"]


def labelled_rows(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Identity and ``label_code`` of the training rows, without the cost of their features."""
    repaired = relabel_vertical_scans(join_labels(labels, flows))
    return repaired.select(START, SRC, DST, F.col(SPORT).alias(RAW_PORTS[0]), F.col(DPORT).alias(RAW_PORTS[1]),
                           class_code(LABEL).alias("label_code"))


def training_set(flows: DataFrame, labels: DataFrame, raw_ports: bool = False) -> DataFrame:
    """Labelled rows: identity, the 39 features and ``label_code`` of the repaired label.

    Labels are joined on the null-safe identity, vertical-scan probes are
    relabelled, and statistics are computed over the joined rows only.  With
    ``raw_ports`` the original (nullable int) ports ride along as
    ``__raw_sport`` and ``__raw_dport``.  The joined rows are checkpointed once, because
    every statistic reads them.
    """
    repaired = relabel_vertical_scans(join_labels(labels, flows)).drop("label_before")
    out = labelled_features(repaired).withColumn("label_code", class_code(LABEL))
    return out.select(*MATRIX_COLUMNS, "label_code", *(RAW_PORTS if raw_ports else []))


def labelled_features(labelled: DataFrame) -> DataFrame:
    """Identity, the 39 features, label and ports as given of labelled flows, with statistics over these flows."""
    rows = saved(labelled.withColumns({"__raw_sport": F.col(SPORT), "__raw_dport": F.col(DPORT)}))
    return feature_matrix(enrich_flows(rows, keep=[LABEL, *RAW_PORTS]), extra=[LABEL, *RAW_PORTS])


def suspect_labels_job(flows: DataFrame, labels: DataFrame, output_dir: str) -> DataFrame:
    """Every labelled flow with the class that its features suggest, whether or not its label agrees.

    Labels are taken as given, without the repair that training applies.  Below ``suspects``,
    the rows whose label looks wrong are written as headered CSV, most confident first.
    """
    same = [START, SRC, DST, *RAW_PORTS]
    judged = suspect_labels(labelled_features(join_labels(labels, flows)), LABEL, FEATURES, same)
    judged.select(START, SRC, DST, F.col(RAW_PORTS[0]).alias(SPORT), F.col(RAW_PORTS[1]).alias(DPORT), LABEL,
                  "suggested", "confidence", "is_suspect").write.parquet(f"{output_dir}/judged")
    rows = flows.sparkSession.read.parquet(f"{output_dir}/judged")
    write_csv(rows.where("is_suspect").drop("is_suspect").orderBy(F.desc("confidence"), *IDENTITY, LABEL),
              f"{output_dir}/suspects")
    return rows


@dataclass
class TrainResult:
    model: FlowClassifier
    model_dir: str
    report: DataFrame
    confusion: DataFrame
    split: DataFrame


def train_job(flows: DataFrame, labels: DataFrame, model_dir: str,
              params: BoostingParams | None = None, test: float = 0.2,
              seed: int = 42) -> TrainResult:
    """Fits on a stratified 80% of the training set, reports on the other 20%, saves the model.

    The training set and the split are checkpointed to the session's
    checkpoint folder (boosting rereads them every round).  Writes the model
    with its class map and feature list, the report and the hold-out
    confusion matrix under ``model_dir``.  The model is fitted on the 80%
    only and is not refitted on all rows.
    """
    spark = flows.sparkSession
    shared_dir(spark)
    ts = training_set(flows, labels, raw_ports=True).checkpoint()
    split = stratified_split(ts, "label_code", test, seed, SPLIT_BY).checkpoint()
    train = with_weights(split.where(~F.col("is_holdout")), "label_code")
    model = fit_classifier(train, "label_code", "weight", FEATURES, params)
    hold = split.where(F.col("is_holdout"))
    scored = model.predict(hold).select(class_name("label_code").alias("actual"),
                                        F.col("prediction").alias("predicted"))
    model.save(model_dir)
    classification_report(scored).write.mode("overwrite").parquet(f"{model_dir}/report")
    confusion_matrix(scored).write.mode("overwrite").parquet(f"{model_dir}/confusion")
    return TrainResult(model=model, model_dir=model_dir,
                       report=spark.read.parquet(f"{model_dir}/report"),
                       confusion=spark.read.parquet(f"{model_dir}/confusion"), split=split)
