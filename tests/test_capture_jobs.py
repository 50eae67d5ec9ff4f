"""Jobs that start from capture files give what their packets give, and count what they could not read."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from flowsight.operators.assembly import flow_keys, flow_records
from flowsight.operators.detectors import detect_flood, detect_vertical_scan
from flowsight.operators.stats import payload_quantile, payload_quantile_approx

from conftest import data_dir


@pytest.fixture(scope="module")
def captures(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/captures.parquet")


def _folder() -> str:
    return tempfile.mkdtemp(prefix="capture-job-", dir="/tmp")


def test_approximate_quantile_is_near_the_exact_one(spark):
    flows = spark.read.parquet(f"{data_dir('sf0.01')}/flows.parquet")
    exact, near = payload_quantile(flows).first(), payload_quantile_approx(flows).first()
    below = lambda v: flows.where(F.col("octetTotalCount") <= v).count() / flows.count()
    assert below(near[0]) >= 0.74 and near[0] <= exact[0] * 1.05 + 1
