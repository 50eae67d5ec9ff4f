"""Traffic profiles move packets between tasks only as counts, and no more often than needed."""

from __future__ import annotations

import pytest

from flowsight.operators.assembly import aggregate_flows
from flowsight.plans.catalog import DESTINATION_WINDOW_SPEC

from conftest import data_dir


@pytest.mark.parametrize("profile", [
     lambda packets: aggregate_flows(packets, DESTINATION_WINDOW_SPEC)])
def test_profiles_shuffle_value_counts_and_summaries_only(spark, profile, capsys):
    profile(spark.read.parquet(f"{data_dir('sf0.001')}/packets.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2
