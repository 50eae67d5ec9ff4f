"""Training and scoring jobs: their laws, with few boosting rounds to keep the tests fast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from flowsight.operators.enrich import enrich_flows
from flowsight.operators.features import FEATURES, feature_matrix
from flowsight.operators.labels import join_labels, relabel_vertical_scans
from flowsight.plans.scoring import classify_job, over_all_cores, scoring_matrix
from flowsight.plans.training import training_set

from conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return [spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in ("flows", "flow_labels")]


def test_all_cores_take_part_in_scoring(spark, tables):
    matrix = scoring_matrix(tables[0])
    sizes = [r["count"] for r in matrix.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 2 * min(sizes)
    assert over_all_cores(spark.range(0, 9, 1, 50)).rdd.getNumPartitions() == 50
