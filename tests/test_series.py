"""Sliced series scans against a brute-force reading on random ticks.

The ticks are made up for the test: one hot series holding most rows, a few
small ones, many trades sharing an instant, gaps of exactly 30 minutes, and
null prices.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeline.functions.times import time_slice
from tapeline.operators.series import DEFAULT_SLICE_MINUTES, asof_fill, moving_average

BY = ["trade_dt", "symbol", "exchange"]
DAY = dt.date(2025, 3, 9)  # the night the clocks change in New York


def _ticks(seed: int, n: int):
    rng = np.random.default_rng(seed)
    base = dt.datetime.combine(DAY, dt.time(0, 0))
    symbols = rng.choice(["HOT", "A", "B"], size=n, p=[0.8, 0.1, 0.1])
    # Times on a coarse grid so instants repeat and 30-minute gaps are exact.
    minutes = rng.integers(0, 24 * 60, size=n)
    seconds = rng.choice([0, 0, 0, 30], size=n)
    micros = rng.choice([0, 0, 1], size=n)
    rows = []
    for i in range(n):
        tm = base + dt.timedelta(minutes=int(minutes[i]), seconds=int(seconds[i]), microseconds=int(micros[i]))
        price = None if rng.random() < 0.05 else Decimal(int(rng.integers(100, 10000))) / 100
        kind = "T" if rng.random() < 0.6 else "Q"
        rows.append((DAY, str(symbols[i]), "NYSE", tm, i, kind, price))
    return pd.DataFrame(rows, columns=BY + ["event_tm", "event_seq_nb", "kind", "price"])


def _row(r) -> tuple:
    return (r[0], r[1], r[2], pd.Timestamp(r[3]).to_pydatetime(), int(r[4]))


def _brute_average(trades: pd.DataFrame) -> dict:
    out = {}
    for _, g in trades.groupby(BY):
        for r in g.itertuples():
            window = g[(g.event_tm >= r.event_tm - dt.timedelta(minutes=30)) & (g.event_tm <= r.event_tm)]
            vals = [v for v in window.price if v is not None]
            out[r.event_seq_nb] = float(sum(vals)) / len(vals) if vals else None
    return out


def _brute_asof(quotes: pd.DataFrame, trades: pd.DataFrame) -> dict:
    out = {}
    for q in quotes.itertuples():
        same = trades[(trades.symbol == q.symbol) & (trades.event_tm <= q.event_tm)]
        if same.empty:
            out[q.event_seq_nb] = None
        else:
            best = same.sort_values(["event_tm", "event_seq_nb"]).iloc[-1]
            out[q.event_seq_nb] = best.event_seq_nb
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("slice_minutes", [1, 5, 30, 31, 45, 60])
def test_moving_average_and_asof_match_brute_force(spark, seed, slice_minutes):
    ticks = _ticks(seed, 1500)
    trades_pd, quotes_pd = ticks[ticks.kind == "T"], ticks[ticks.kind == "Q"]
    key = "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb long"
    trades = spark.createDataFrame(
        [_row(r) + (r[6],) for r in trades_pd.itertuples(index=False)], key + ", trade_price decimal(18,6)"
    ).repartition(5)
    quotes = spark.createDataFrame([_row(r) for r in quotes_pd.itertuples(index=False)], key)

    averaged = moving_average(trades, BY, "trade_price", "avg", slice_minutes=slice_minutes)
    got = {r.event_seq_nb: r.avg for r in averaged.collect()}
    want = _brute_average(trades_pd)
    assert got.keys() == want.keys()
    assert all((got[k] is None and want[k] is None) or abs(got[k] - want[k]) < 1e-9 for k in want)

    matched = asof_fill(quotes, trades.withColumnRenamed("event_seq_nb", "seq").withColumn("event_seq_nb", F.col("seq")),
                        BY, ["seq"], slice_minutes=slice_minutes)
    assert {r.event_seq_nb: r.seq for r in matched.collect()} == _brute_asof(quotes_pd, trades_pd)


def test_hot_series_is_spread_over_many_window_groups(spark):
    ticks = _ticks(3, 4000)
    hot = ticks[(ticks.symbol == "HOT") & (ticks.kind == "T")]
    frame = spark.createDataFrame(
        [(pd.Timestamp(r.event_tm).to_pydatetime(),) for r in hot.itertuples()], "event_tm timestamp_ntz"
    ).withColumn("slice", time_slice(F.col("event_tm"), 5))
    sizes = [r["count"] for r in frame.groupBy("slice").count().collect()]
    # The hot series is one group for a plain window; sliced, no group holds
    # more than a small share of it.
    assert len(sizes) > 200 and max(sizes) < 0.02 * len(hot)


def test_slices_sum_up_a_sparse_series(spark):
    # A tick every ten minutes: the summary that the scans carry along must be shorter than the rows.
    ticks = spark.range(144).select((F.lit(dt.datetime.combine(DAY, dt.time())).cast("timestamp_ntz")
                                     + F.make_dt_interval(mins=(F.col("id") * 10).cast("int"))).alias("event_tm"))
    slices = ticks.select(time_slice(F.col("event_tm"), DEFAULT_SLICE_MINUTES)).distinct().count()
    assert slices <= 144 / 5


def test_moving_average_counts_repeats_and_skips_nulls_across_slices(spark):
    at = lambda hour, minute: dt.datetime.combine(DAY, dt.time(hour, minute))
    rows = [(at(10, 45), 1), (at(10, 45), 1), (at(10, 50), None), (at(11, 5), 4), (at(11, 15), 7), (at(11, 46), None)]
    ticks = spark.createDataFrame([(DAY, "A", "NYSE", tm, None if p is None else Decimal(p)) for tm, p in rows],
                                  "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, price decimal(18,6)")
    averaged = moving_average(ticks, BY, "price", "avg")
    assert averaged.columns == [*ticks.columns, "avg"]
    got = sorted((r.event_tm, r.price is None, r.avg) for r in averaged.collect())
    assert got == [(at(10, 45), False, 1.0), (at(10, 45), False, 1.0), (at(10, 50), True, 1.0),
                   (at(11, 5), False, 2.0), (at(11, 15), False, 3.25), (at(11, 46), True, None)]
    assert moving_average(ticks.limit(0), BY, "price", "avg").collect() == []


def test_moving_average_reads_its_ticks_once(spark, tmp_path):
    ticks = spark.createDataFrame([_row(r) for r in _ticks(4, 10).itertuples(index=False)],
                                  "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb long")
    ticks.withColumn("price", F.lit(1).cast("decimal(18,6)")).write.parquet(str(tmp_path / "ticks"))
    averaged = moving_average(spark.read.parquet(str(tmp_path / "ticks")), BY, "price", "avg")
    assert averaged._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
