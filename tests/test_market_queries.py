"""Market jobs against their reference SQL (DuckDB) over the test tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from tapeline.operators import analytics as A
from tapeline.plans import daily as D
from tapeline.plans import market as M
from tapeline.plans import market_sql as S

CASES = {
    "latest_trade_versions": (M.latest_trade_versions, S.LATEST_TRADE_VERSIONS),
    "latest_quote_versions": (M.latest_quote_versions, S.LATEST_QUOTE_VERSIONS),
    "trade_moving_avg": (lambda s, r: A.trade_moving_avg(M.corrected_trades(s, r)), S.TRADE_MOVING_AVG),
    "symbol_moving_avg": (M.symbol_moving_avg, S.SYMBOL_MOVING_AVG),
    "prior_day_close": (M.prior_day_close, S.PRIOR_DAY_CLOSE),
    "asof_last_trade": (M.asof_last_trade, S.ASOF_LAST_TRADE),
    "trade_prevailing_quote": (M.trade_prevailing_quote, S.TRADE_PREVAILING_QUOTE),
    "quote_price_movement": (M.quote_price_movement, S.QUOTE_PRICE_MOVEMENT),
    "daily_close_prices": (M.daily_close_prices, S.DAILY_CLOSE_PRICES),
    "daily_ohlcv": (M.daily_ohlcv, S.DAILY_OHLCV),
    "daily_vwap": (M.daily_vwap, S.DAILY_VWAP),
    "last_quote_of_day": (M.last_quote_of_day, S.LAST_QUOTE_OF_DAY),
    "crossed_quotes": (M.crossed_quotes, S.CROSSED_QUOTES),
    "quote_spread_stats": (M.quote_spread_stats, S.QUOTE_SPREAD_STATS),
    "top_symbols_by_volume": (M.top_symbols_by_volume, S.TOP_SYMBOLS_BY_VOLUME),
    "trade_bars_30min": (M.trade_bars_30min, S.TRADE_BARS_30MIN),
    "prior_session_calendar": (M.prior_session_calendar, S.PRIOR_SESSION_CALENDAR),
    "collect_price_versions": (M.collect_price_versions, S.COLLECT_PRICE_VERSIONS),
    "late_arrival_report": (M.late_arrival_report, S.LATE_ARRIVAL_REPORT),
    "approx_distinct_symbols": (M.approx_distinct_symbols, S.APPROX_DISTINCT_SYMBOLS),
    "enrich_quotes": (M.enriched, S.ENRICHED_QUOTES),
    "eod_load": (D.eod_load, S.EOD_LOAD),
    "attach_price_versions": (M.attach_price_versions, S.ATTACH_PRICE_VERSIONS),
    "correction_audit": (M.correction_audit, S.CORRECTION_AUDIT),
    "resend_report": (M.resend_report, S.RESEND_REPORT),
    "landing_validation": (M.landing_validation, S.LANDING_VALIDATION),
    "symbol_daily_activity": (M.symbol_daily_activity, S.SYMBOL_DAILY_ACTIVITY),
    "last_known_close": (M.last_known_close, S.LAST_KNOWN_CLOSE),
    "prior_day_close_trailing_avg": (M.prior_day_close_trailing_avg, S.PRIOR_DAY_CLOSE_TRAILING_AVG),
    "quote_trade_timeline": (M.quote_trade_timeline, S.QUOTE_TRADE_TIMELINE),
    "best_bid_offer": (M.best_bid_offer, S.BEST_BID_OFFER),
    "quotes_without_trade": (M.quotes_without_trade, S.QUOTES_WITHOUT_TRADE),
    "preview_enriched_quotes": (M.preview_enriched_quotes, S.PREVIEW_ENRICHED_QUOTES),
    "enrich_quotes_for_day": (M.enrich_quotes_for_day, S.ENRICH_QUOTES_FOR_DAY),
    "select_trades_for_day": (M.select_trades_for_day, S.SELECT_TRADES_FOR_DAY),
    "intraday_volume_profile": (M.intraday_volume_profile, S.INTRADAY_VOLUME_PROFILE),
    "regular_hours_quotes": (M.regular_hours_quotes, S.REGULAR_HOURS_QUOTES),
}


ON_SF001 = ["enrich_quotes", "asof_last_trade", "trade_moving_avg", "prior_day_close", "trade_prevailing_quote"]


@pytest.mark.parametrize(
    "name,folder", [(n, "odd") for n in sorted(CASES)] + [(n, "sf0.01") for n in ON_SF001]
)
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    root = f"{data_root}/{folder}"
    expected = duck(root).execute(sql).df()
    got = job(spark, root).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert_same_rows(expected, got)


def test_stored_flagship_equals_plan(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    stored = M.enrich_quotes(spark, root, out=str(scratch / "enriched")).toPandas()
    assert_same_rows(M.enriched(spark, root).toPandas(), stored)
    assert (scratch / "enriched").is_dir()
    assert any(p.name.startswith("trade_dt=") for p in (scratch / "enriched").iterdir())


def test_day_result_equals_flagship_rows_of_that_day(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    full = M.enriched(spark, root).toPandas()
    day = sorted(full["trade_dt"].unique())[len(full["trade_dt"].unique()) // 2]
    one = M.enrich_quotes_for_day(spark, root, day, out=str(scratch / "one_day")).toPandas()
    assert_same_rows(full[full["trade_dt"] == day], one)


def test_backfill_resumes_and_equals_flagship(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    out = str(scratch / "backfill")
    M.backfill_enriched_quotes(spark, root, out, stop_after=2)
    partial = {p.name for p in (scratch / "backfill").iterdir() if p.name.startswith("trade_dt=")}
    assert len(partial) == 2
    result = M.backfill_enriched_quotes(spark, root, out).toPandas()
    assert_same_rows(M.enriched(spark, root).toPandas(), result)


def test_preview_is_first_twenty_in_key_order(spark, data_root):
    root = f"{data_root}/sf0.01"
    full = M.enriched(spark, root).toPandas()
    head = full.sort_values(["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]).head(20)
    got = M.preview_enriched_quotes(spark, root).toPandas()
    assert_same_rows(head, got)


def test_quotes_without_trade_counts(spark, data_root):
    root = f"{data_root}/sf0.01"
    full = M.enriched(spark, root).toPandas()
    got = M.quotes_without_trade(spark, root).toPandas()
    assert got["quotes"].sum() == len(full)
    assert got["no_trade"].sum() == full["last_trade_price"].isna().sum()
    assert got["no_close"].sum() == full["bid_pr_mv"].isna().sum()


def test_select_trades_for_day_keeps_every_version(spark, data_root):
    root = f"{data_root}/odd"
    day = M.latest_session(spark, root)
    got = M.select_trades_for_day(spark, root, day).toPandas()
    expected = duck(root).execute(
        "SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_price FROM market_events "
        f"WHERE partition = 'T' AND trade_dt = DATE '{day.isoformat()}'"
    ).df()
    assert_same_rows(expected, got)


def test_stage_views_answer_user_sql(spark, data_root):
    root = f"{data_root}/sf0.001"
    got = M.stage_sql_views(
        spark, root, "SELECT count(*) AS n FROM global_temp.corrected_trades WHERE trade_dt = :day",
        {"day": M.latest_session(spark, root)},
    ).first()["n"]
    trades = M.corrected_trades(spark, root).toPandas()
    assert got == (trades["trade_dt"] == M.latest_session(spark, root)).sum()
