"""Exact verdicts and means, and small inputs with known answers, all made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
import subprocess
import sys
from decimal import Decimal
from aqualake.plans import analytics as an
from aqualake.plans import metering as mt

MOMENTS = "x decimal(10,2), n long, s decimal(38,0), q decimal(38,0)"


def readings(spark, rows):
    schema = "reading_id long, meter_id long, read_on date, register_value decimal(10,2), consumption decimal(10,2)"
    return spark.createDataFrame([(i, m, dt.date(2024, 1, 1) + dt.timedelta(days), Decimal(r), c and Decimal(c))
                                  for i, m, days, r, c in rows], schema)


def test_replaced_meters_restart_from_zero(spark):
    rows = [(1, 1, 0, "604.36", "20"), (2, 1, 30, "25.35", "25.35"), (3, 1, 60, "50.00", "24.65"),
            (4, 2, 0, "9.00", "9.00"), (5, 2, 30, "4.00", "5.00"), (6, 3, 0, "100", "10"), (7, 3, 30, "90", "8"),
            (8, 4, 0, "100", "10"), (9, 4, 30, "1", None), (10, 5, 0, "3", "3")]
    assert {r.reading_id for r in mt.meter_replacements(readings(spark, rows)).collect()} == {2, 5}


def test_every_subscriber_gets_a_forecast(spark):
    facts = spark.createDataFrame([(i, dt.date(2024, 1, i), Decimal(i)) for i in range(1, 6)],
                                  "subscriber_id long, read_on date, consumption decimal(10,2)")
    found = {r.subscriber_id: r.forecast_consumption for r in an.consumption_forecast(facts).collect()}
    assert found == {i: Decimal(i) for i in range(1, 6)}


def test_a_local_session_needs_no_settings(tmp_path):
    code = ("from pyspark.sql import SparkSession; from aqualake.session import run_dir, checkpointed; "
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate(); "
            "s.range(3).write.parquet(run_dir(s, 'plain')); assert checkpointed(s.range(3)).count() == 3")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
