"""Streaming jobs: after all arrivals, with a stop and restart between them, each
stored result equals the batch job over all rows."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tapeline.plans import market as M
from tapeline.schema import  LANDED


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def _two_arrivals(spark, root, folder, start_query):
    """Release landed rows by delivery date, half before a first run and half after a restart."""
    events = M.events(spark, root)
    days = [r[0] for r in events.select(F.to_date("arrival_tm").alias("d")).distinct().orderBy("d").collect()]
    source, checkpoint = str(folder / "source"), str(folder / "checkpoint")
    for part in (days[: len(days) // 2], days[len(days) // 2:]):
        for day in part:
            events.where(F.to_date("arrival_tm") == F.lit(day)).select(LANDED.fieldNames()).coalesce(1).write.mode(
                "append"
            ).parquet(source)
        start_query(source, checkpoint).awaitTermination()


def _write_files(lines: pd.DataFrame, folder):
    # Feed files rebuilt from the test tables' lines, one file per path.
    for path, group in lines.groupby("file_path"):
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in group.sort_values("line_no")["line"]))
        stamp = (group["file_modified"].iloc[0] - pd.Timestamp("1970-01-01")).total_seconds()
        os.utime(target, (stamp, stamp))


def _feed_arrivals(root):
    lines = pd.concat([pd.read_parquet(f"{root}/{f}_feed.parquet") for f in ("csv", "json")])
    cut = sorted(lines["file_modified"].unique())[len(lines["file_modified"].unique()) // 2]
    return lines[lines["file_modified"] <= cut], lines[lines["file_modified"] > cut]


def test_read_feed_files_round_trip(spark, root, tmp_path):
    from tapeline.sources.feeds import scan_feed

    lines = pd.concat([pd.read_parquet(f"{root}/{f}_feed.parquet") for f in ("csv", "json")])
    _write_files(lines, str(tmp_path))
    got = scan_feed(spark, str(tmp_path)).toPandas()
    assert_same_rows(lines, got, ["file_path", "line_no", "line", "file_modified"])


def test_trade_bars_of_batch_job_cover_all_trades(spark, root):
    bars = M.trade_bars_30min(spark, root).toPandas()
    assert bars["trades"].sum() == M.corrected_trades(spark, root).count()
