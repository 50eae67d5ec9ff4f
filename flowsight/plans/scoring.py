"""Scoring: flows (or capture files) to written predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.functions.classes import binary_label
from flowsight.ml.classifier import FlowClassifier
from flowsight.ml.evaluation import class_counts
from flowsight.operators.enrich import enrich_flows
from flowsight.operators.features import feature_matrix
from flowsight.schemas import DPORT, IDENTITY, SPORT
from flowsight.session import saved
from flowsight.sources.csv import write_predictions


def over_all_cores(table: DataFrame) -> DataFrame:
    """A stored table in at least as many partitions as there are cores, for work that is slow per row."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else table.repartition(cores)


def scoring_matrix(flows: DataFrame) -> DataFrame:
    """The stored feature matrix of the flows, with their ports as given in ``__raw_sport`` and ``__raw_dport``.

    It is stored because adaptive execution would otherwise merge the small
    matrix into few partitions and have all trees run there.
    """
    carried = flows.withColumns({"__raw_sport": F.col(SPORT), "__raw_dport": F.col(DPORT)})
    enriched = enrich_flows(carried, keep=["__raw_sport", "__raw_dport"])
    return over_all_cores(saved(feature_matrix(enriched, extra=["__raw_sport", "__raw_dport"])))


def score_flows(model: FlowClassifier, flows: DataFrame) -> DataFrame:
    """One prediction row per flow: identity (ports as given), Binary_Label, prediction.

    Statistics and the payload quantile come from ``flows`` itself.
    """
    scored = model.predict(scoring_matrix(flows))
    return scored.select(
        *IDENTITY[:3], F.col("__raw_sport").alias(SPORT), F.col("__raw_dport").alias(DPORT),
        binary_label("prediction").alias("Binary_Label"), "prediction")


def classify_job(model: FlowClassifier, flows: DataFrame, output_dir: str) -> DataFrame:
    """Scores every flow, writes predictions as headered CSV and per-class counts as Parquet.

    Scoring runs once into a Parquet copy; the CSV export, the counts and the
    returned predictions all read that copy.
    """
    spark = flows.sparkSession
    score_flows(model, flows).write.mode("errorifexists").parquet(f"{output_dir}/scored")
    predictions = spark.read.parquet(f"{output_dir}/scored")
    write_predictions(predictions, f"{output_dir}/predictions")
    class_counts(predictions).write.mode("overwrite").parquet(f"{output_dir}/prediction_counts")
    return predictions
