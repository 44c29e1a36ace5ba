"""End-of-day upserts on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tapeline.operators import corrections as K
from tapeline.schema import LANDED

D1, D2 = dt.date(2025, 3, 3), dt.date(2025, 3, 4)


def _trade(day, seq, price, arrival_hour, batch="b"):
    tm = dt.datetime.combine(day, dt.time(10, 0))
    return ("T", day, "T", "AAA", tm, seq, "NYSE", Decimal(price), 100, None, None, None, None,
            dt.datetime.combine(day, dt.time(arrival_hour, 0)), batch)


def test_latest_version_carries_each_value_once(spark):
    rows = spark.createDataFrame([_trade(D1, 1, "10", 17)], LANDED)
    plan = K.latest_version(rows)._jdf.queryExecution().optimizedPlan().toString()
    (step,) = (line for line in plan.splitlines() if "Aggregate" in line)
    assert step.count("trade_price#") == 1
