"""Report jobs against their reference SQL (DuckDB), and the laws of those that keep state."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from tapeline.plans import market as M
from tapeline.plans.market_sql import ENRICHED_QUOTES
from tapeline.plans.refresh import refresh_enriched_quotes


def by_date(folder) -> dict[str, set[str]]:
    """Stored files of each date."""
    return {p.name: {f.name for f in p.glob("*.parquet")} for p in Path(folder).glob("trade_dt=*")}


def test_refreshes_rewrite_only_what_late_rows_change(spark, data_root, tmp_path):
    root, out = f"{data_root}/sf0.001", f"{tmp_path}/enriched"
    events = M.events(spark, root)
    arrivals = [r[0] for r in events.select("arrival_tm").distinct().orderBy("arrival_tm").collect()]
    late = F.col("arrival_tm") > F.lit(arrivals[len(arrivals) // 2])
    refresh_enriched_quotes(events.where(~late), out)
    before = by_date(out)
    resent = events.where(~late).withColumn("arrival_tm", F.col("arrival_tm") + F.expr("INTERVAL 1 MINUTE"))
    refresh_enriched_quotes(events.where(~late).unionByName(resent), out, resent)
    assert by_date(out) == before

    # Late rows in two portions, each with early and late batches.
    portions = [late & (F.pmod(F.hash("batch_id"), F.lit(2)) == n) for n in (0, 1)]
    arrived = events.where(~late)
    for portion in portions:
        arrived = arrived.unionByName(events.where(portion))
        refresh_enriched_quotes(arrived, out, events.where(portion))
    assert_same_rows(duck(root).execute(ENRICHED_QUOTES).df(), spark.read.parquet(out).toPandas())
    assert any(by_date(out).get(day) == files for day, files in before.items())


def test_an_interrupted_refresh_is_made_good(spark, data_root, tmp_path):
    root, out = f"{data_root}/sf0.001", f"{tmp_path}/enriched"
    events = M.events(spark, root)
    refresh_enriched_quotes(events, out)
    day = M.latest_session(spark, root)
    # As if a refresh had opened this date, written something else, and stopped.
    spark.createDataFrame([(day, 99, "")], "trade_dt date, seq long, inputs string").write.mode("append").parquet(f"{out}/_inputs")
    stale = spark.read.parquet(f"{out}/trade_dt={day}").limit(1)
    stale = spark.createDataFrame(stale.collect(), stale.schema)
    stale.write.mode("overwrite").parquet(f"{out}/trade_dt={day}")
    other = events.where(F.col("trade_dt") < F.lit(day)).limit(1)
    refresh_enriched_quotes(events, out, other)
    assert_same_rows(duck(root).execute(ENRICHED_QUOTES).df(), spark.read.parquet(out).toPandas())


def quotes_of(spark, rows):
    at = lambda s: dt.datetime(2025, 3, 3, 10) + dt.timedelta(seconds=s)
    rows = [(dt.date(2025, 3, 3), "A", at(s), i, e, b, 1, a, 1) for i, (s, e, b, a) in enumerate(rows)]
    return spark.createDataFrame(rows, "trade_dt date, symbol string, event_tm timestamp_ntz, event_seq_nb long, "
                                       "exchange string, bid_price decimal(18,6), bid_size int, ask_price decimal(18,6), ask_size int")


def test_a_crossed_period_spans_time_slices(spark):
    from decimal import Decimal as D

    from tapeline.operators.venues import crossed_market_periods

    # Made-up quotes: crossed from the second quote on, for over an hour, wider in between; then for good.
    quotes = quotes_of(spark, [
        (0, "X", D(10), D(11)), (1, "Y", D(12), D(13)), (1800, "Y", D(14), D(15)), (3000, "X", D(10), D(11)),
        (4000, "Y", D(9), D(10)), (4000, "Y", D(10), D(12)), (5000, "X", D(13), D(14)),
    ])
    rows = crossed_market_periods(quotes).orderBy("start_tm").collect()
    start = dt.datetime(2025, 3, 3, 10)
    assert [((r.start_tm - start).seconds, r.end_tm and (r.end_tm - start).seconds, r.max_cross) for r in rows] == [
        (1, 4000, D(3)), (5000, None, D(1))]
