"""Column helpers and table checks on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from coilwise.functions import columns
from coilwise.operators import  reshape


@pytest.fixture(scope="module")
def parts(spark):
    return spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, " "), ("b", None, ""), ("b", None, None), ("c", 2, "y"), ("c", 3, "x")],
        "kind string, size int, label string")


def test_columns_by_exclusion(parts):
    assert reshape.select_except(parts, ["SIZE"], prefix="p_", suffix="_s").columns == ["p_kind_s", "p_label_s"]
    assert reshape.select_except(parts).columns == parts.columns
