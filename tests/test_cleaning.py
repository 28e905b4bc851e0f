"""Cleaning the operational tables."""

from __future__ import annotations

import tempfile

import pytest

from aqualake.functions.text import composed, single_spaced
from aqualake.pipelines import cleaning
from aqualake.sources import tables as tb
from aqualake.sources.operational import read_operational
from pyspark.sql import functions as F
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_matches_reference_sql_and_a_second_pass_changes_nothing(spark, folder):
    root = data_dir(folder)
    target = tempfile.mkdtemp(prefix="clean-", dir=spark.conf.get("spark.checkpoint.dir"))
    log = cleaning.clean_tables(spark, read_operational(spark, root), target).collect()
    assert {"faults", "neighborhoods", "readings", "subscribers"} <= {row.table_name for row in log}
    assert_same_rows(log, duck(root, cleaning.CLEAN_OPERATIONAL_TABLES_SQL))
    raw = read_operational(spark, root)
    cleaned = {name: tb.read_current(spark, target, name) for name in raw}
    assert {name: df.count() for name, df in cleaned.items()} == {name: df.distinct().count() for name, df in raw.items()}
    assert all(cleaned[name].schema == raw[name].schema for name in raw)
    assert cleaning.clean(cleaned)[1].collect() == []


def test_text_forms(spark):
    """Made-up texts with white space of many kinds and a letter in two parts."""
    rows = [("\u00a0 a\u2003\n b\x85",), ("I\u0307zmir",), ("",), (None,), ("\x1c",)]
    df = spark.createDataFrame(rows, "t string").select(composed(single_spaced(F.col("t"))).alias("t"))
    assert [row.t for row in df.collect()] == ["a b", "\u0130zmir", "", None, "\x1c"]
