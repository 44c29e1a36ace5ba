"""Laws of the landing store: whole reruns, redelivered batches, quarantine parsed again, feed reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows
from tapeline.operators import ingest as I
from tapeline.plans import daily, ingest, market
from tapeline.schema import FEED_LINES, INGESTED_COLUMNS

DELIVERED = dt.datetime(2025, 3, 3, 18)
TRADE = "x,2025-3-3 10:00:00.0,T,A,2025-3-3 10:00:00.0,{},NYSE,10.5,{}"  # made-up line


def feeds(spark, root, csv):
    """A folder of tables with these CSV lines and one JSON line."""
    rows = [("csv/a.txt", i + 1, line, DELIVERED) for i, line in enumerate(csv)]
    spark.createDataFrame(rows, FEED_LINES).write.mode("overwrite").parquet(f"{root}/csv_feed.parquet")
    spark.createDataFrame([("json/a.txt", 1, "{}", DELIVERED)], FEED_LINES).write.mode("overwrite").parquet(f"{root}/json_feed.parquet")
    return str(root)


def test_a_whole_rerun_leaves_no_old_row(spark, tmp_path):
    broken, fixed = [TRADE.format(1, 5), TRADE.format(2, "many")], [TRADE.format(1, 5), TRADE.format(2, 7)]
    landing, work, bad = (f"{tmp_path}/{n}" for n in ("landing", "work", "bad"))
    lines = lambda df: sorted((r.file_path, r.line_no, r.partition) for r in df.collect())
    before, after = feeds(spark, tmp_path / "before", broken), feeds(spark, tmp_path / "after", fixed)
    expected = [("csv/a.txt", 1, "T"), ("csv/a.txt", 2, "T"), ("json/a.txt", 1, "B")]
    for root in (before, after):
        stored = ingest.ingest_feeds(spark, root, landing)
        quarantined = ingest.quarantine_bad_lines(spark, root, bad)
        daily.daily_market_run(spark, root, work)
    assert lines(stored) == lines(ingest.read_landing(spark, f"{work}/landing")) == expected
    assert [r.file_path for r in quarantined.collect()] == ["json/a.txt"]
    # Quarantining into a store that holds trades leaves them alone.
    ingest.quarantine_bad_lines(spark, after, landing)
    assert lines(ingest.read_landing(spark, landing)) == expected


def test_a_date_without_quotes_left_is_emptied(spark, data_root, tmp_path):
    root, out = f"{data_root}/sf0.001", f"{tmp_path}/enriched"
    market.enrich_quotes(spark, root, out)
    day = market.latest_session(spark, root)
    events = market.events(spark, root).where((F.col("trade_dt") != F.lit(day)) | (F.col("rec_type") == "T"))
    events.write.parquet(f"{tmp_path}/tables/market_events.parquet")
    assert market.enrich_quotes(spark, f"{tmp_path}/tables", out).where(F.col("trade_dt") == F.lit(day)).isEmpty()


def test_quarantine_parsed_again_equals_a_full_ingest(spark, data_root, tmp_path, monkeypatch):
    root, landing = f"{data_root}/sf0.001", f"{tmp_path}/landing"
    tagged = ingest.ingested_tables(spark, root)
    lines = spark.read.parquet(f"{root}/csv_feed.parquet").unionByName(spark.read.parquet(f"{root}/json_feed.parquet"))
    quote = F.col("partition") == "Q"
    older = tagged.join(lines.select("file_path", "line_no", "line"), ["file_path", "line_no"]).withColumns(
        {"raw_line": F.when(quote, F.col("line")).otherwise(F.col("raw_line")),
         "trade_dt": F.when(~quote, F.col("trade_dt")), "partition": F.when(quote, "B").otherwise(F.col("partition"))})
    ingest.ingest_batches(older.drop("line"), landing)
    trades = {f for f in ingest.read_landing(spark, landing).inputFiles() if "partition=T" in f}
    full = tagged.select(INGESTED_COLUMNS).toPandas()
    stages, cut = [], ingest.cut_lineage
    monkeypatch.setattr(ingest, "cut_lineage", lambda df, name: stages.append(name) or cut(df, name))
    for _ in range(2):
        got = ingest.reprocess_quarantine(spark, landing)
        assert_same_rows(full, got.toPandas())
    assert stages == ["parsed-again"] * 2  # freed lines are stored without another copy
    assert trades and trades <= set(got.inputFiles())


def test_events_are_traced_to_their_lines(spark, data_root):
    events = ingest.ingested_tables(spark, f"{data_root}/sf0.001").where("partition <> 'B'").toPandas()
    got = ingest.trace_corrected_events(spark, f"{data_root}/sf0.001").toPandas()
    assert got["lines"].sum() == len(events) and len(got) < len(events)
    supplied = got.merge(events, on=["file_path", "line_no"], suffixes=("", "_of_line"))
    assert len(supplied) == len(got)
    for c in ("symbol", "event_seq_nb", "arrival_tm", "trade_price", "bid_size"):
        assert (supplied[c].eq(supplied[f"{c}_of_line"]) | supplied[c].isna() & supplied[f"{c}_of_line"].isna()).all()


def test_gaps_in_sequence_numbers_cross_slices(spark, monkeypatch):
    monkeypatch.setattr(I, "SEQUENCE_SLICE", 4)
    at = lambda s: dt.datetime(2025, 3, 3, 10, 0, s)
    top = 2**63 - 1
    rows = [("T", "X", 1, at(1)), ("Q", "X", 2, at(2)), ("T", "X", 2, at(3)), ("T", "X", 23, at(4)), ("T", "X", 22, at(9)),
            ("B", None, None, None), ("T", "Y", -top - 1, at(1)), ("T", "Y", top, at(2)), ("T", "x", 5, at(1))]
    got = I.feed_sequence_gaps(spark.createDataFrame(rows, "partition string, exchange string, event_seq_nb long, event_tm timestamp_ntz"))
    assert sorted((r.exchange, r.first_missing, r.last_missing, int(r.missing), r.before_tm, r.after_tm) for r in got.collect()) == [
        ("X", 3, 21, 19, at(3), at(9)), ("Y", -top, top - 1, 2 * top, at(1), at(2))]
