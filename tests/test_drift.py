"""Feature drift against distributions computed with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from flowsight.ml.drift import feature_drift


def _found(spark, old, new, features=("x",)):
    schema = ", ".join(f"{f} double" for f in features)
    rows = feature_drift(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), list(features)).collect()
    return {r["feature"]: (r["drift"], r["old_median"], r["new_median"]) for r in rows}


def test_small_cases(spark):
    one, two = [(v,) for v in (1.0, 2.0, 3.0, 4.0)], [(v,) for v in (3.0, 4.0, 5.0, 6.0)]
    assert _found(spark, one, two) == {"x": (0.5, 2.5, 4.5)}
    assert _found(spark, two, one) == {"x": (0.5, 4.5, 2.5)}
    assert _found(spark, one, one * 3) == {"x": (0.0, 2.5, 2.5)}
    assert _found(spark, one, [(9.0,), (None,)]) == {"x": (1.0, 2.5, 9.0)}
    assert _found(spark, one, []) == {"x": (None, 2.5, None)}
    assert _found(spark, [], []) == {"x": (None, None, None)}


def test_many_values_over_several_tasks(spark):
    random = np.random.default_rng(3)
    old = np.column_stack([random.normal(size=3001), random.integers(0, 4, 3001), np.zeros(3001)])
    new = np.column_stack([random.normal(0.3, 2, size=2000), random.integers(1, 6, 2000), np.zeros(2000)])
    found = _found(spark, old.tolist(), new.tolist(), ("a", "b", "c"))
    for i, name in enumerate("abc"):
        at = np.union1d(old[:, i], new[:, i])
        upto = [np.searchsorted(np.sort(side[:, i]), at, "right") / len(side) for side in (old, new)]
        expected = (np.abs(upto[0] - upto[1]).max(), np.median(old[:, i]), np.median(new[:, i]))
        assert found[name] == pytest.approx(expected)
