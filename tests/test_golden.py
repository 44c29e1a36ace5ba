"""Hand-worked cases for ties, frame edges, corrections and closes.

All rows are made up for the test: two sessions of one symbol on two
exchanges, with a correction, same-instant trades and a one-microsecond edge.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tapeline.operators import analytics as A
from tapeline.operators import closes as C
from tapeline.operators import corrections as K
from tapeline.schema import LANDED

D1, D2 = dt.date(2020, 8, 7), dt.date(2020, 8, 10)


def _tm(day, text):
    return dt.datetime.combine(day, dt.time.fromisoformat(text))


# (date, type, symbol, exchange, time, seq, price or bid, ask, arrival hour)
ROWS = [
    (D1, "T", "AAA", "NYSE", "15:20:00", 1, "5", None, 1),
    (D1, "T", "AAA", "NYSE", "15:40:00", 2, "10", None, 1),
    (D1, "T", "AAA", "NASDAQ", "15:50:00", 3, "15", None, 1),
    (D1, "T", "AAA", "NYSE", "15:59:00", 4, "11", None, 1),
    (D2, "Q", "AAA", "NYSE", "09:29:00", 5, "10.5", "11.5", 1),
    (D2, "T", "AAA", "NYSE", "09:30:00", 6, "99", None, 1),
    (D2, "T", "AAA", "NYSE", "09:30:00", 6, "12", None, 2),
    (D2, "Q", "AAA", "NYSE", "10:00:00", 7, "13.5", "14.5", 1),
    (D2, "T", "AAA", "NYSE", "10:00:00", 8, "14", None, 1),
    (D2, "T", "AAA", "NYSE", "10:00:00.000001", 9, "16", None, 1),
    (D2, "T", "AAA", "NYSE", "10:00:00.000001", 10, "21", None, 1),
    (D2, "Q", "AAA", "NYSE", "10:45:00", 11, "20.5", "21.5", 1),
    (D2, "Q", "AAA", "NASDAQ", "10:05:00", 12, "15.25", "15.75", 1),
    (D2, "Q", "BBB", "NYSE", "10:05:00", 13, "7", "8", 1),
]


@pytest.fixture(scope="module")
def landed(spark):
    data = []
    for day, kind, sym, ex, tm, seq, px, ask, hour in ROWS:
        is_t = kind == "T"
        data.append((
            kind, day, kind, sym, _tm(day, tm), seq, ex,
            Decimal(px) if is_t else None, 100 if is_t else None,
            None if is_t else Decimal(px), None if is_t else 100,
            None if is_t else Decimal(ask), None if is_t else 100,
            dt.datetime(2020, 8, 10, 20, 0) + dt.timedelta(hours=hour), f"b{hour}",
        ))
    return spark.createDataFrame(data, LANDED)


def _d(x):
    return None if x is None else Decimal(str(x))


def test_price_versions(landed):
    sets = {r.event_seq_nb: r.trade_prices for r in K.collect_price_versions(landed).collect()}
    assert sets[6] == [Decimal("12"), Decimal("99")]
    kept = K.attach_price_versions(landed).where("event_seq_nb = 6").collect()
    assert len(kept) == 2
    latest = K.latest_trades(K.latest_version(landed)).where("event_seq_nb = 6").collect()
    assert [r.trade_price for r in latest] == [Decimal("12")]


def test_moving_average_edges_and_ties(landed):
    trades = K.latest_trades(K.latest_version(landed))
    avg = {r.event_seq_nb: r.mov_avg_pr for r in A.trade_moving_avg(trades).collect()}
    assert [avg[s] for s in (6, 8, 9, 10)] == [12, 13, 17, 17]


@pytest.mark.parametrize("minutes", [1, 5, 30, 1440])
def test_slicing_does_not_change_results(landed, minutes):
    from tapeline.operators.series import asof_fill, moving_average
    from tapeline.schema import SERIES

    trades = K.latest_trades(K.latest_version(landed))
    avg = moving_average(trades, SERIES, "trade_price", "m", slice_minutes=minutes)
    assert sorted((r.event_seq_nb, r.m) for r in avg.collect()) == sorted(
        (r.event_seq_nb, r.mov_avg_pr) for r in A.trade_moving_avg(trades).collect()
    )
    quotes = K.latest_quotes(K.latest_version(landed))
    filled = asof_fill(quotes, trades, SERIES, ["trade_price"], slice_minutes=minutes)
    assert {r.event_seq_nb: r.trade_price for r in filled.collect()} == {
        5: None, 7: Decimal("14"), 11: Decimal("21"), 12: None, 13: None
    }


def test_closes_both_readings(landed):
    corrected = K.latest_version(landed)
    trades, days = K.latest_trades(corrected), C.sessions(corrected)
    last = {(r.exchange, r.trade_dt): r.close_price for r in C.prior_day_close(trades, days).collect()}
    assert last == {("NYSE", D2): Decimal("11"), ("NASDAQ", D2): Decimal("15")}
    trailing = {r.exchange: r.close_price for r in C.prior_day_close_trailing_avg(trades, days).collect()}
    assert trailing == {"NYSE": 12.0, "NASDAQ": 10.0}


def test_enriched_quotes(landed):
    corrected = K.latest_version(landed)
    got = {
        r.event_seq_nb: (r.last_trade_price, r.last_mov_avg_pr, r.bid_pr_mv, r.ask_pr_mv)
        for r in A.enrich_quotes(K.latest_trades(corrected), K.latest_quotes(corrected), C.sessions(corrected)).collect()
    }
    assert got == {
        5: (None, None, _d(-0.5), _d(0.5)),
        7: (_d(14), 13.0, _d(2.5), _d(3.5)),
        11: (_d(21), 17.0, _d(9.5), _d(10.5)),
        12: (None, None, _d(0.25), _d(0.75)),
        13: (None, None, None, None),
    }


def test_latest_version_is_idempotent_and_unique(spark, data_root):
    from tapeline.plans import market as M

    events = M.events(spark, f"{data_root}/odd")
    once = K.latest_version(events)
    again = K.latest_version(once.withColumn("partition", once["rec_type"]).withColumn("batch_id", once["rec_type"]))
    assert once.count() == once.select("rec_type", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb").distinct().count()
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from tapeline.plans import market as M

    root = f"{data_root}/sf0.001"
    trades, quotes, days = M.corrected_trades(spark, root), M.corrected_quotes(spark, root), M.trading_sessions(spark, root)
    base = sorted(map(tuple, A.enrich_quotes(trades, quotes, days).collect()))
    shuffled = A.enrich_quotes(trades.repartition(7), quotes.repartition(3).orderBy("event_tm"), days)
    assert sorted(map(tuple, shuffled.collect())) == base
