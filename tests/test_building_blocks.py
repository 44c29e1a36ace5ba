"""Small building blocks on rows built here (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tapeline.functions.fields import extract_json_fields, json_string
from tapeline.functions.numbers import cast_numbers
from tapeline.functions.times import parse_trade_date, slice_start
from tapeline.operators import analytics as A
from tapeline.operators import closes as C
from tapeline.operators import corrections as K
from tapeline.operators import selection as S
from tapeline.plans import market as M
from tapeline.sources.tables import query_view, scan_partition, write_partitioned


def test_number_and_date_parsers(spark):
    df = spark.createDataFrame([(" 12\r", "10.0000005", "2025-3-9 2:30:00.5", "2025-3-9")], "a string, p string, t string, d string")
    row = cast_numbers(df, {"a": "int", "p": "price"}).select(
        "a", "p", parse_trade_date(F.col("t"), "csv").alias("t"), parse_trade_date(F.col("d"), "json").alias("d")
    ).first()
    assert row.a == 12 and row.p == Decimal("10.000001")
    assert row.t == dt.date(2025, 3, 9) and row.d == dt.date(2025, 3, 9)


def test_json_fields(spark):
    df = spark.createDataFrame([('{"symbol": "A\\u0042", "x": 1}',), ("[1]",)], "line string")
    got = df.select(extract_json_fields(F.col("line"), ["symbol", "missing"]).alias("f")).collect()
    assert got[1].f is None
    sym = df.select(json_string(extract_json_fields(F.col("line"), ["symbol"])["symbol"]).alias("s")).first().s
    assert sym == "AB"


def test_bars_start_on_the_half_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 0),), (dt.datetime(2025, 3, 9, 2, 29, 59, 999999),)], "t timestamp_ntz")
    assert [r.b for r in df.select(slice_start(F.col("t"), 30).alias("b")).collect()] == [
        dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 2, 0)
    ]


def test_partition_write_and_scan(spark, data_root, tmp_path):
    from tapeline.plans import ingest as P

    events = P.ingested_tables(spark, f"{data_root}/sf0.001").drop("batch_id", "feed")
    write_partitioned(events, str(tmp_path), "b1")
    bad = scan_partition(spark, str(tmp_path), "B", P.LANDING)
    assert "PartitionFilters: [isnotnull(partition" in bad._jdf.queryExecution().executedPlan().toString()
    assert bad.count() == events.where("partition = 'B'").count()


def test_selection_and_views(spark, data_root):
    root = f"{data_root}/sf0.001"
    trades = M.corrected_trades(spark, root)
    days = M.trading_sessions(spark, root)
    day = sorted(r.trade_dt for r in days.collect())[3]
    prior = sorted(r.trade_dt for r in days.collect())[2]
    assert {r.trade_dt for r in S.filter_prior_day(trades, day, days).collect()} == {prior}
    assert S.project_trades(trades).columns == ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_price"]
    timeline = A.union_timeline(M.corrected_quotes(spark, root), A.trade_moving_avg(trades))
    assert S.filter_quotes(timeline).count() == M.corrected_quotes(spark, root).count()
    by_method = C.prior_day_close(trades, days, method="trailing_avg").count()
    assert by_method == C.prior_day_close(trades, days).count()
    n = query_view(trades, "stage_trades", "SELECT count(*) AS n FROM global_temp.stage_trades", "global").first().n
    assert n == trades.count()


def test_collect_and_attach_versions_agree(spark, data_root):
    events = M.events(spark, f"{data_root}/odd")
    sets = K.collect_price_versions(events)
    attached = K.attach_price_versions(events)
    assert attached.count() == sets.agg(F.sum("versions")).first()[0]
