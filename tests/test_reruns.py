"""Reruns replace all that was stored of their scope, and feed roots may be spelled any way."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tapeline.functions.fields import extract_json_fields, json_integer, json_price
from tapeline.functions.numbers import parse_price_text
from tapeline.functions.times import digits
from tapeline.plans import market
from tapeline.sources.feeds import scan_feed
from tapeline.sources.tables import save_table, scratch_root, write_by_date, write_landing


def test_a_batch_ingested_anew_leaves_no_old_row(spark, tmp_path):
    path = f"{tmp_path}/landing"
    schema = "batch_id string, partition string, trade_dt date, line string"
    day = dt.date(2025, 3, 3)
    old = spark.createDataFrame([("b1", "B", day, "bad"), ("b1", "T", day, "one"), ("b2", "T", day, "other")], schema)
    write_landing(old, path)
    write_landing(spark.createDataFrame([("b1", "T", day, "two")], schema), path, load=1)
    fixed = spark.createDataFrame([("b1", "T", day, "one"), ("b1", "T", day, "fixed")], schema)
    write_landing(fixed, path, ["b1"])
    assert sorted(r.line for r in spark.read.parquet(path).collect()) == ["fixed", "one", "other"]


def test_a_day_without_rows_is_emptied(spark, tmp_path):
    path = f"{tmp_path}/a folder/by date"
    days = [dt.date(2025, 3, d) for d in (3, 4)]
    write_by_date(spark.createDataFrame([(days[0], 1), (days[1], 2)], "trade_dt date, n int"), path)
    write_by_date(spark.createDataFrame([], "trade_dt date, n int"), path, [days[1]])
    assert [tuple(r) for r in spark.read.parquet(path).select("trade_dt", "n").collect()] == [(days[0], 1)]


def test_feed_roots_give_the_same_paths(spark, tmp_path):
    root = tmp_path / "feed + root"
    (root / "csv").mkdir(parents=True)
    (root / "csv" / "a b.txt").write_text("one\ntwo\n")
    for spelling in (str(root), f"{root}/", f"file://{root}"):
        assert [r.file_path for r in scan_feed(spark, spelling).collect()] == ["csv/a b.txt"] * 2


def test_a_view_does_not_hide_the_saved_table(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("averages_test")
    assert save_table(spark.range(5), "averages_test", f"{tmp_path}/t").count() == 5
    spark.catalog.dropTempView("averages_test")
    spark.sql("DROP TABLE averages_test")


def test_edges_of_numbers(spark):
    lines = [  # made-up lines
        '{"p": 10.0000004999999999, "n": 99.9999999}',
        '{"p": "1.5\\n", "n": 1}',
        '{"p": 1, "n": 2, "x": [NaN,NaN]}',
        '{"p": 1, "n": 2, "x": "a: NaN, b"}',
        '{"p": NaN, "n": 2}',
    ]
    doc = extract_json_fields(F.col("line"), ["p", "n"])
    rows = (
        spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").withColumn("d", doc)
        .select("i", F.col("d").isNotNull().alias("ok"), json_price(F.col("d.p")).cast("string").alias("p"), json_integer(F.col("d.n"), "int").alias("n"))
        .orderBy("i").collect()
    )
    assert [tuple(r)[1:] for r in rows] == [
        (True, "10.000000", 99), (True, None, 1), (True, "1.000000", 2), (True, "1.000000", 2), (True, None, 2)]
    text = spark.range(1).select(parse_price_text(F.lit("10.0000004999999999")).cast("string")).first()[0]
    assert text == "10.000000"


def test_times_are_written_as_the_wall_clock_has_them(spark):
    ts = F.lit("2025-03-09 02:30:00").cast("timestamp_ntz")
    assert spark.range(1).select(digits(ts, 14)).first()[0] == "20250309023000"


def test_a_stored_result_outlives_its_stages(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    scratch = Path(scratch_root(spark).removeprefix("file:")) / "tapeline"
    folders = lambda: set(scratch.glob("*/*"))
    before = folders()
    stored = market.enrich_quotes(spark, root, f"{tmp_path}/enriched", slice_minutes=45)
    assert folders() == before
    other = market.enriched(spark, root)
    assert folders() > before
    assert stored.exceptAll(other).isEmpty() and other.exceptAll(stored).isEmpty()


def test_closes_are_read_for_the_prior_session_only(spark, data_root):
    plan = market.enriched_for_day(spark, f"{data_root}/sf0.001", "2025-03-31")._jdf.queryExecution().optimizedPlan().toString()
    assert "= 2025-03-28)" in plan
