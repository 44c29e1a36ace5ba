"""Feed parsing against a brute-force per-line reading, golden lines, and the landing store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from line_parser import parse_csv_line, parse_json_line
from tapeline.operators import ingest as I
from tapeline.plans import ingest as P
from tapeline.schema import FEED_LINES, INGESTED_COLUMNS

CHECKED = [c for c in INGESTED_COLUMNS if c not in ("file_path", "line_no", "arrival_tm")]


def _same(expected, got):
    if hasattr(got, "to_pydatetime"):
        got = got.to_pydatetime()
    return expected == got or (expected is None and got is None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed", ["csv", "json"])
def test_every_line_matches_brute_force_reading(spark, data_root, folder, feed):
    root = f"{data_root}/{folder}"
    job = P.ingest_csv_feed if feed == "csv" else P.ingest_json_feed
    parse = parse_csv_line if feed == "csv" else parse_json_line
    got = {(r.file_path, r.line_no): r.asDict() for r in job(spark, root).collect()}
    lines = pd.read_parquet(f"{root}/{feed}_feed.parquet")
    assert len(got) == len(lines.drop_duplicates(["file_path", "line_no"]))
    wrong = []
    for r in lines.itertuples():
        row = got[(r.file_path, r.line_no)]
        expected = parse_csv_line(r.line) if parse is parse_csv_line else parse_json_line(r.line)
        if not all(_same(expected[c], row[c]) for c in CHECKED) or row["arrival_tm"] != r.file_modified:
            wrong.append(r.line[:120])
    assert not wrong, f"{len(wrong)} lines differ, e.g. {wrong[:3]}"


def _lines(spark, feed_lines):
    # Lines made up for the test, delivered in one file.
    stamp = dt.datetime(2020, 8, 7, 18, 0)
    rows = [(f"data/{i}.txt", i + 1, line, stamp) for i, line in enumerate(feed_lines)]
    return spark.createDataFrame(rows, FEED_LINES)


CSV_GOLDEN = [
    ("2020-08-07,2020-08-07 09:30:00.0,T,AAA,2020-08-07 09:31:00.25,1,NYSE,10.25,100", "T"),
    ("2020-08-07,2020-08-07 09:30:00.0,Q,AAA,2020-08-07 09:31:00.25,2,NYSE,10.2,100,10.3,200", "Q"),
    ("junk,2020-8-7 9:30:00.0,T,AAA,2020-8-7 9:31:00.5,3,NYSE,-1,0,extra", "T"),
    ("2020-08-07,2020-08-07 09:30:00.0,T,AAA,2020-08-07 09:31:00,4,NYSE,10.25,100", "bad_field"),
    ("2020-08-07,2020-08-07 09:30:00.0,Q,AAA,2020-08-07 09:31:00.25,5,NYSE,10.2,100", "bad_field"),
    ("2020-08-07,2020-08-07 09:30:00.0,T,AAA,2020-08-07 09:31:00.25,6,NYSE,10.25,1.5", "bad_field"),
    ("2020-08-07,2020-08-07 09:30:00.0,T,AAA,2020-08-07 09:31:00.25,7,NYSE,nan,100", "bad_field"),
    ("2020-08-07,2020-08-07 09:30:00.0,T,AAA,2020-08-07 09:31:00.25,8,NYSE,1_0.5,100", "bad_field"),
    ("2020-08-07,2020-08-07 09:30:00.0,T,AAA,2020-08-07 09:31:00.25,9,NYSE,10.25,100\r", "T"),
    ("2020-08-07,2020-02-30 09:30:00.0,T,AAA,2020-08-07 09:31:00.25,10,NYSE,10.25,100", "bad_field"),
    ("a,b,t", "unknown_type"),
    ("a", "unknown_type"),
    ("", "unknown_type"),
]

JSON_GOLDEN = [
    ('{"event_type":"T","trade_dt":"2020-08-07","symbol":"AAA","event_tm":"2020-08-07 09:31:00.25",'
     '"event_seq_nb":"8","exchange":"NASDAQ","price":10.25,"size":100.0}', "T"),
    ('{"event_type":"Q","trade_dt":"2020-08-07","symbol":"AAA","event_tm":"2020-08-07 09:31:00.25",'
     '"event_seq_nb":9,"exchange":"NASDAQ","bid_pr":10.2,"bid_size":100,"ask_pr":10.3,"ask_size":200}', "Q"),
    ('{"event_type":"T","trade_dt":"2020-08-07","symbol":null,"event_tm":"2020-08-07 09:31:00.25",'
     '"event_seq_nb":10,"exchange":"NASDAQ","price":10.25,"size":100}', "bad_field"),
    ('{"event_type":"T","trade_dt":"2020-08-07","symbol":"AAA","event_tm":"2020-08-07 09:31:00.25",'
     '"event_seq_nb":11,"exchange":"NASDAQ","price":NaN,"size":100}', "bad_field"),
    ('{"event_type":"T","trade_dt":"2020-08-07","symbol":"A\\u0041","event_tm":"2020-08-07 09:31:00.25",'
     '"event_seq_nb":12.9,"exchange":"NASDAQ","price":"10.2500004","size":"7"}', "T"),
    ('{"event_type":"X"}', "unknown_type"),
    ('{"event_type":"t"}', "unknown_type"),
    ('{"event_type":"T"', "malformed_json"),
    ('[{"event_type":"T"}]', "malformed_json"),
    ('{"event_type":"T"} trailing', "malformed_json"),
    ("", "malformed_json"),
]


@pytest.mark.parametrize("feed,cases", [("csv", CSV_GOLDEN), ("json", JSON_GOLDEN)])
def test_golden_lines(spark, feed, cases):
    parse = I.ingest_csv if feed == "csv" else I.ingest_json
    got = parse(_lines(spark, [line for line, _ in cases])).orderBy("line_no").collect()
    outcome = [r.reject_reason or r.partition for r in got]
    assert outcome == [want for _, want in cases]
    for row, (line, _) in zip(got, cases):
        if row.partition == "B":
            assert row.raw_line == line and row.rec_type is None and row.trade_price is None
        else:
            assert row.raw_line is None and row.arrival_tm == dt.datetime(2020, 8, 7, 18, 0)


def test_json_values_are_decoded_truncated_and_rounded(spark):
    row = I.ingest_json(_lines(spark, [JSON_GOLDEN[4][0]])).first()
    assert row.symbol == "AA" and row.event_seq_nb == 12 and row.trade_size == 7
    assert row.trade_price == Decimal("10.250000")


def test_lines_in_equal_rows_out_per_file(spark, data_root):
    root = f"{data_root}/odd"
    recon = P.ingest_reconciliation(spark, root).toPandas()
    assert (recon["lines"] == recon["trades"] + recon["quotes"] + recon["bad"]).all()
    feeds = pd.concat([pd.read_parquet(f"{root}/{f}_feed.parquet") for f in ("csv", "json")])
    assert recon["lines"].sum() == len(feeds.drop_duplicates(["file_path", "line_no"]))


def test_landing_store_rerun_replaces_only_its_batch(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    landing = str(scratch / "landing")
    tagged = P.ingested_tables(spark, root)
    P.ingest_batches(tagged, landing)
    before = P.read_landing(spark, landing).toPandas()
    batch = sorted(before["batch_id"].unique())[1]
    failing = tagged.withColumn("raw_line", F.when(F.col("line_no") > 0, F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        P.ingest_batches(failing, landing, [batch])
    P.ingest_batches(tagged, landing, [batch])
    after = P.read_landing(spark, landing).toPandas()
    assert len(after) == len(before)
    assert not after.duplicated(["file_path", "line_no"]).any()
    assert {p.name for p in (scratch / "landing").iterdir() if p.is_dir()} == {
        f"batch_id={b}" for b in before["batch_id"].unique()
    }


def test_quarantine_lists_exactly_the_bad_lines(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    bad = P.quarantine_bad_lines(spark, root, landing=str(scratch / "quarantine")).toPandas()
    parsed = P.ingest_feeds(spark, root, landing=str(scratch / "all")).toPandas()
    assert len(bad) == (parsed["partition"] == "B").sum()
    assert set(bad["feed"]) <= {"csv", "json"}
    assert (bad["reject_reason"] != "malformed_json").all() or (bad[bad["reject_reason"] == "malformed_json"]["feed"] == "json").all()
    assert all(p.name.startswith("batch_id=") for p in (scratch / "quarantine").iterdir() if p.is_dir())


def test_bad_line_summary_shares(spark, data_root):
    root = f"{data_root}/sf0.01"
    summary = P.bad_line_summary(spark, root).toPandas()
    parsed = P.ingested_tables(spark, root).toPandas()
    assert summary["bad_lines"].sum() == (parsed["partition"] == "B").sum()
    assert ((summary["share"] > 0) & (summary["share"] <= 1)).all()


@pytest.mark.parametrize("ingest", [I.ingest_csv, I.ingest_json])
def test_filter_on_parsed_columns_does_not_parse_again(spark, ingest):
    events = ingest(_lines(spark, [CSV_GOLDEN[0][0]]))
    size = lambda df: len(df._jdf.queryExecution().optimizedPlan().toString())
    assert size(I.quarantine_bad_records(events)) < 1.5 * size(events)


def test_json_numbers_are_typed_without_repeated_lookups(spark):
    plan = I.ingest_json(_lines(spark, [JSON_GOLDEN[0][0]]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("schemaOfVariant") < 12
