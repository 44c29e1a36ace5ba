"""Market jobs over a data folder holding ``market_events`` and ``trading_days``.

Each job takes the session and the folder; jobs that store a result also take
an output location, defaulting to a fresh folder under the shared
``spark.checkpoint.dir``. Corrected trades and quotes are always derived from
the landed events first (latest version per event key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import analytics as A
from tapeline.operators import closes as C
from tapeline.operators import corrections as K
from tapeline.operators import selection as S
from tapeline.operators.series import DEFAULT_SLICE_MINUTES
from tapeline.schema import ENRICHED, ENRICHED_COLUMNS, KEY
from tapeline.sources.tables import (
    cut_lineage,
    dates_in,
    new_location,
    path_exists,
    preview,
    query_view,
    read_stored,
    read_table,
    save_table,
    temporary_stages,
    write_by_date,
)


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_events")


def corrected_trades(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every trade event (key, price, size)."""
    ev = events(spark, root)
    return K.latest_trades(K.latest_version(ev.where(F.col("rec_type") == "T")))


def corrected_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every quote event (key, bid, ask)."""
    ev = events(spark, root)
    return K.latest_quotes(K.latest_version(ev.where(F.col("rec_type") == "Q")))


def trading_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions: the distinct dates of corrected trades and quotes.

    Every event key with a known symbol and exchange survives correction, so
    the dates are taken straight from those rows (one small aggregate).
    """
    return C.sessions(K.with_known_series(events(spark, root)).where(F.col("rec_type").isin("T", "Q")))


def latest_session(spark: SparkSession, root: str):
    """The most recent trade date in the landed events: the default processing date."""
    return events(spark, root).agg(F.max("trade_dt")).first()[0]


# Corrections ---------------------------------------------------------------


def latest_trade_versions(spark: SparkSession, root: str) -> DataFrame:
    return corrected_trades(spark, root)


def latest_quote_versions(spark: SparkSession, root: str) -> DataFrame:
    return corrected_quotes(spark, root)


def collect_price_versions(spark: SparkSession, root: str) -> DataFrame:
    return K.collect_price_versions(events(spark, root))


def attach_price_versions(spark: SparkSession, root: str) -> DataFrame:
    return K.attach_price_versions(events(spark, root))


def correction_audit(spark: SparkSession, root: str) -> DataFrame:
    return K.correction_audit(events(spark, root))


def resend_report(spark: SparkSession, root: str) -> DataFrame:
    return K.resend_report(events(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return K.late_arrival_report(events(spark, root))


def landing_validation(spark: SparkSession, root: str) -> DataFrame:
    return K.landing_validation(events(spark, root))


def symbol_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    ev = events(spark, root)
    return K.symbol_daily_activity(ev, K.latest_version(ev))


def select_trades_for_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Landed trade rows of one date, every version, with key and price.

    The partition and date filters reach the scan (partition pruning on a
    partitioned landing store, row-group filters on a single file).
    """
    day = A.as_date(day) if day is not None else latest_session(spark, root)
    return S.project_trades(S.filter_trade_date(events(spark, root).where(F.col("partition") == "T"), day))


# Series analytics ----------------------------------------------------------


def trade_moving_avg(spark: SparkSession, root: str, table: str = "trade_moving_avg", path: str | None = None) -> DataFrame:
    """Trades with their 30-minute series average, saved as a catalog table for later stages."""
    result = A.trade_moving_avg(corrected_trades(spark, root))
    return save_table(result, table, path or new_location(spark, table))


def symbol_moving_avg(spark: SparkSession, root: str) -> DataFrame:
    return A.symbol_moving_avg(corrected_trades(spark, root))


def asof_last_trade(spark: SparkSession, root: str) -> DataFrame:
    fixed = corrected(spark, root)
    return A.asof_last_trade(K.latest_quotes(fixed), K.latest_trades(fixed))


def quote_trade_timeline(spark: SparkSession, root: str) -> DataFrame:
    fixed = corrected(spark, root)
    return A.quote_trade_timeline(A.trade_moving_avg(K.latest_trades(fixed)), K.latest_quotes(fixed))


def prior_day_close(spark: SparkSession, root: str) -> DataFrame:
    return C.prior_day_close(corrected_trades(spark, root), trading_sessions(spark, root))


def prior_day_close_trailing_avg(spark: SparkSession, root: str) -> DataFrame:
    return C.prior_day_close_trailing_avg(corrected_trades(spark, root), trading_sessions(spark, root))


def last_known_close(spark: SparkSession, root: str) -> DataFrame:
    return C.last_known_close(corrected_trades(spark, root), trading_sessions(spark, root))


def quote_price_movement(spark: SparkSession, root: str) -> DataFrame:
    closes = C.prior_day_close(corrected_trades(spark, root), trading_sessions(spark, root))
    moved = A.price_movement(corrected_quotes(spark, root), closes)
    return moved.select(*KEY, "bid_price", "ask_price", "close_price", "bid_pr_mv", "ask_pr_mv")


def prior_session_calendar(spark: SparkSession, root: str) -> DataFrame:
    return C.session_calendar(read_table(spark, root, "trading_days"))


def corrected(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every landed trade and quote, materialised once.

    This is the end-of-day table the analytics read; checkpointing it to the
    shared folder lets every later branch scan it instead of re-correcting.
    """
    return cut_lineage(K.latest_version(eod_partitions(events(spark, root))))


def eod_partitions(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("partition").isin("T", "Q"))


def enriched(
    spark: SparkSession, root: str, slice_minutes: int = DEFAULT_SLICE_MINUTES, fixed: DataFrame | None = None
) -> DataFrame:
    """The flagship plan over corrected trades and quotes, not yet stored. ``fixed``
    may pass the corrected events."""
    fixed = fixed if fixed is not None else corrected(spark, root)
    return A.enrich_quotes(
        K.latest_trades(fixed), K.latest_quotes(fixed), C.sessions(fixed), slice_minutes=slice_minutes
    )


def regular_hours_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Enriched quotes whose time lies within their date's session open and close.

    Averages and last trades still see the whole day; only the quotes are
    restricted. The calendar has one row per date, so it is broadcast.
    """
    calendar = read_table(spark, root, "trading_days").where(F.col("is_open"))
    hours = F.broadcast(calendar.select("trade_dt", "session_open", "session_close"))
    return (
        enriched(spark, root)
        .join(hours, "trade_dt")
        .where(S.is_open_session(F.col("event_tm"), F.col("session_open"), F.col("session_close")))
        .select(ENRICHED_COLUMNS)
    )


def enrich_quotes(
    spark: SparkSession, root: str, out: str | None = None, slice_minutes: int = DEFAULT_SLICE_MINUTES
) -> DataFrame:
    """Flagship job: enrich every quote and store the result partitioned by trade date."""
    out = out or new_location(spark, "enrich_quotes")
    with temporary_stages(spark):
        fixed = corrected(spark, root)
        # Dates that have lost all their quotes are emptied, too.
        write_by_date(enriched(spark, root, slice_minutes, fixed), out, dates_in(fixed) if path_exists(spark, out) else None)
    return read_stored(spark, out, ENRICHED)


def enriched_for_day(
    spark: SparkSession, root: str, day, days: DataFrame | None = None, fixed: DataFrame | None = None
) -> DataFrame:
    """The flagship for one date. Trades and quotes are read for that date only;
    the closes come from the prior session, found over the whole history.
    A run over many dates may pass what it has already computed: the sessions
    as ``days`` and the corrected events as ``fixed``."""
    day = A.as_date(day)
    days = days if days is not None else trading_sessions(spark, root)
    trades = K.latest_trades(fixed) if fixed is not None else corrected_trades(spark, root)
    quotes = K.latest_quotes(fixed) if fixed is not None else corrected_quotes(spark, root)
    closes = C.prior_day_close(S.filter_prior_day(trades, day, days), days)
    return A.enrich_quotes(
        S.filter_trade_date(trades, day),
        S.filter_trade_date(quotes, day),
        days,
        closes=closes,
    )


def enrich_quotes_for_day(spark: SparkSession, root: str, day=None, out: str | None = None) -> DataFrame:
    """Enrich one processing date and overwrite only that date's partition of the result."""
    day = A.as_date(day) if day is not None else latest_session(spark, root)
    out = out or new_location(spark, "enrich_quotes")
    with temporary_stages(spark):
        write_by_date(enriched_for_day(spark, root, day), out, [day])
    return read_stored(spark, out, ENRICHED).where(F.col("trade_dt") == F.lit(day))


def backfill_enriched_quotes(spark: SparkSession, root: str, out: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Rebuild the enriched table one date at a time, oldest first, resumable.

    A date's partition is committed atomically by its write; completed dates
    are recorded in ``<out>/_done`` only after that. A rerun skips recorded
    dates, so a stopped backfill resumes after the last completed date and no
    date is stored twice. ``stop_after`` ends the run after that many dates.
    Events of the dates to do are corrected once and stored by date and type; each
    date then reads its own trades and quotes and the prior session's trades.
    """
    out = out or new_location(spark, "enrich_quotes_backfill")
    done_path = f"{out}/_done"
    done = set()
    if path_exists(spark, done_path):
        done = {r[0] for r in spark.read.parquet(done_path).collect()}
    with temporary_stages(spark):
        # One row per trading date: a calendar-sized table, computed once and
        # driving the loop.
        days = cut_lineage(trading_sessions(spark, root), "sessions")
        dates = [r[0] for r in days.select("trade_dt").orderBy("trade_dt").collect()]
        pending = [day for day in dates if day not in done][:stop_after]
        if pending:
            first = dates[max(dates.index(pending[0]) - 1, 0)]  # its closes serve the first date to do
            needed = eod_partitions(events(spark, root)).where(F.col("trade_dt").between(first, pending[-1]))
            fixed = cut_lineage(K.latest_version(needed), "corrected", by=["trade_dt", "rec_type"])
        for day in pending:
            with temporary_stages(spark):
                write_by_date(enriched_for_day(spark, root, day, days, fixed), out, [day])
            spark.createDataFrame([(day,)], "trade_dt date").write.mode("append").parquet(done_path)
    return read_stored(spark, out, ENRICHED)


def preview_enriched_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty enriched quotes by date, symbol, exchange, time and sequence."""
    return preview(enriched(spark, root), ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]).select(
        ENRICHED_COLUMNS
    )


def stage_sql_views(spark: SparkSession, root: str, sql: str | None = None, args: dict | None = None) -> DataFrame:
    """Name the stages as views and query them with SQL.

    ``corrected_trades`` and ``corrected_quotes`` are global views (visible to
    other sessions of the application as ``global_temp.<name>``);
    ``trade_moving_avg`` and ``prior_day_close`` are session views. The
    default query is the last trade and average of every series and date.
    """
    corrected_trades(spark, root).createOrReplaceGlobalTempView("corrected_trades")
    corrected_quotes(spark, root).createOrReplaceGlobalTempView("corrected_quotes")
    spark.table("global_temp.corrected_trades").transform(A.trade_moving_avg).createOrReplaceTempView(
        "trade_moving_avg"
    )
    prior_day_close(spark, root).createOrReplaceTempView("prior_day_close")
    default = """
        SELECT trade_dt, symbol, exchange, count(*) AS trades,
               max_by(trade_price, struct(event_tm, event_seq_nb)) AS last_trade_price,
               max_by(mov_avg_pr, struct(event_tm, event_seq_nb)) AS last_mov_avg_pr
        FROM trade_moving_avg
        GROUP BY trade_dt, symbol, exchange
    """
    view = spark.table("trade_moving_avg")
    return query_view(view, "trade_moving_avg", sql or default, "session", args)


# Daily reports -------------------------------------------------------------


def daily_close_prices(spark: SparkSession, root: str) -> DataFrame:
    return C.daily_close(corrected_trades(spark, root))


def daily_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_ohlcv(corrected_trades(spark, root))


def daily_vwap(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_vwap(corrected_trades(spark, root))


def last_quote_of_day(spark: SparkSession, root: str) -> DataFrame:
    return A.last_quote_of_day(corrected_quotes(spark, root))


def trade_prevailing_quote(spark: SparkSession, root: str) -> DataFrame:
    fixed = corrected(spark, root)
    return A.trade_prevailing_quote(K.latest_trades(fixed), K.latest_quotes(fixed))


def quotes_without_trade(spark: SparkSession, root: str) -> DataFrame:
    return A.quotes_without_trade(enriched(spark, root))


def crossed_quotes(spark: SparkSession, root: str) -> DataFrame:
    return A.crossed_quotes(corrected_quotes(spark, root))


def quote_spread_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.quote_spread_stats(corrected_quotes(spark, root))


def best_bid_offer(spark: SparkSession, root: str) -> DataFrame:
    return A.best_bid_offer(cut_lineage(corrected_quotes(spark, root), "quotes"))


def trade_bars_30min(spark: SparkSession, root: str) -> DataFrame:
    return A.trade_bars(corrected_trades(spark, root), 30)


def intraday_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average share of daily volume per 30-minute bar of the day, per series, to plan order slicing."""
    return A.intraday_volume_profile(corrected_trades(spark, root), 30)


def top_symbols_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return A.top_symbols_by_volume(corrected_trades(spark, root), 10)


def approx_distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    return A.distinct_symbols(events(spark, root))


def approx_trade_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.trade_price_quantiles(corrected_trades(spark, root))


def approx_spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.spread_quantiles(corrected_quotes(spark, root))
