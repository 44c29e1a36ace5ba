"""End-to-end daily run against an independent path, and approximate quantile accuracy."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from conftest import assert_same_rows
from line_parser import parse_csv_line, parse_json_line
from tapeline.plans import daily as D
from tapeline.plans import market as M
from tapeline.plans import market_sql as S


def _landed_by_brute_force(root: str) -> pd.DataFrame:
    rows = []
    for feed, parse in (("csv", parse_csv_line), ("json", parse_json_line)):
        lines = pd.read_parquet(f"{root}/{feed}_feed.parquet").drop_duplicates(["file_path", "line_no"])
        for r in lines.itertuples():
            row = parse(r.line)
            if row["partition"] in ("T", "Q"):
                row.update(arrival_tm=r.file_modified, batch_id=f"{feed}-{r.file_modified}")
                rows.append(row)
    frame = pd.DataFrame(rows).drop(columns=["raw_line", "reject_reason"])
    return frame


def test_daily_run_equals_flagship_over_parsed_feeds(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    landed = _landed_by_brute_force(root)
    con = duckdb.connect()
    con.register("landed", landed)
    con.execute(
        "CREATE VIEW market_events AS SELECT partition, CAST(trade_dt AS DATE) AS trade_dt, rec_type, symbol, "
        "CAST(event_tm AS TIMESTAMP) AS event_tm, CAST(event_seq_nb AS BIGINT) AS event_seq_nb, exchange, "
        "CAST(trade_price AS DECIMAL(18,6)) AS trade_price, CAST(trade_size AS INTEGER) AS trade_size, "
        "CAST(bid_price AS DECIMAL(18,6)) AS bid_price, CAST(bid_size AS INTEGER) AS bid_size, "
        "CAST(ask_price AS DECIMAL(18,6)) AS ask_price, CAST(ask_size AS INTEGER) AS ask_size, "
        "CAST(arrival_tm AS TIMESTAMP) AS arrival_tm, batch_id FROM landed"
    )
    expected = con.execute(S.ENRICHED_QUOTES).df()
    got = D.daily_market_run(spark, root, work=str(scratch / "daily")).toPandas()
    assert_same_rows(expected, got)
    history = spark.read.parquet(str(scratch / "daily" / "run_history")).toPandas()
    assert set(history["status"]) == {"success"} and len(history) == 3


def _rank_ok(values: list, got, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quantiles_are_within_rank_tolerance(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    trades = M.corrected_trades(spark, root).toPandas()
    got = M.approx_trade_price_quantiles(spark, root).toPandas()
    groups = {k: [v for v in g["trade_price"] if v is not None] for k, g in trades.groupby(["trade_dt", "symbol"])}
    for r in got.itertuples():
        values = groups[(r.trade_dt, r.symbol)]
        assert r.trades == len(trades[(trades.trade_dt == r.trade_dt) & (trades.symbol == r.symbol)])
        if values:
            assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95)
    quotes = M.corrected_quotes(spark, root).toPandas()
    quotes["spread"] = quotes["ask_price"] - quotes["bid_price"]
    spreads = {k: [v for v in g["spread"] if v is not None and v == v] for k, g in quotes.groupby(["trade_dt", "symbol", "exchange"])}
    for r in M.approx_spread_quantiles(spark, root).toPandas().itertuples():
        values = spreads[(r.trade_dt, r.symbol, r.exchange)]
        if values:
            assert all(_rank_ok(values, v, q) for v, q in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)))
